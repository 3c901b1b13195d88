"""NumPy kernels that run on executors, on data that Spark has already aggregated and partitioned."""
