"""DataFrame -> DataFrame operators of the trend report."""
