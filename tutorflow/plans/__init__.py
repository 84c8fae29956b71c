"""Batch jobs of the platform.  Each job is a function ``(spark, base_dir)``
returning a DataFrame, built on a lower-level function that takes
DataFrames so it can be reused and tested on small inputs."""
