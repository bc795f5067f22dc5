"""Batch jobs. Each takes a SparkSession and a data directory, and returns its main result.

Jobs that also write tables take an ``output_dir``. If it is omitted, they write to a new
directory under ``spark.checkpoint.dir``.
"""
