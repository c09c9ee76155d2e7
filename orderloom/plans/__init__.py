"""Batch jobs. Each takes a SparkSession and a `Source`, and returns its result as a DataFrame."""
