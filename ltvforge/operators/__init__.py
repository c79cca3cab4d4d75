"""DataFrame operators: the point-in-time engine, data checks, ranking and metrics."""
