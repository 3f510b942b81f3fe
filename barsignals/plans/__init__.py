"""Batch jobs and reports. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write tables also take `output_dir`. Jobs given the same directory share its tables, and can be rerun
after an interruption. Without `output_dir`, a job writes to a new directory under spark.checkpoint.dir.
"""
