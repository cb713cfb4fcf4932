"""DataFrame-in, DataFrame-out operators of the four jobs."""
