"""DataFrame-level steps composed by the jobs."""
