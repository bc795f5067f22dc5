"""Structured Streaming jobs that update tables incrementally as input files arrive.

Each job takes a SparkSession and a data directory, processes the available input and returns its
table. Rerunning with the same ``output_dir`` resumes from the checkpoint. Watermarks are not used,
because laps can arrive weeks late and must not be dropped. Results are independent of micro-batch
boundaries and arrival order.
"""
