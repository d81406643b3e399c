"""DataFrame-in, DataFrame-out operators for comparing groups."""
