"""DataFrame-to-DataFrame operators behind the jobs."""
