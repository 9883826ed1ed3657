"""Batch jobs: each reads its input tables, composes operators and returns a DataFrame.

A job takes a SparkSession and ``data_dir``, the directory containing the input tables. Jobs that write their
results also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
