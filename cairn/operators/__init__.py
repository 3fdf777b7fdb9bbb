"""DataFrame-to-DataFrame jobs, grouped by domain."""
