"""DataFrame-in, DataFrame-out operators of the indexing engine."""
