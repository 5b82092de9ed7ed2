"""Quote pipeline jobs: publishing, history and index consumers, repair and maintenance."""
