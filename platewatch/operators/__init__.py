"""DataFrame-to-DataFrame transformations. Publishing outputs is left to the jobs."""
