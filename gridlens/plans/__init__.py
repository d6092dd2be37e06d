"""Ready-to-run jobs.

Each takes a SparkSession and the directory of input tables, and returns a DataFrame. Jobs that write
output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
