"""DataFrame transformations shared by the jobs, streams, reports and models."""
