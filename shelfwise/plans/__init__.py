"""Batch jobs.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write files
also take ``out_dir``, which defaults to a new directory under the shared checkpoint directory.
A job module's companion ``<module>_sql`` defines the exact expected results in DuckDB SQL.
"""
