"""DataFrame-to-DataFrame operators: graph, sampling, estimation, changes, windows."""
