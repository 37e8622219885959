"""NumPy kernels that run inside Spark tasks, each on a single batch of bounded size."""
