"""Micro-batch processing and the live views built on top of it."""
