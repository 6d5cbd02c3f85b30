"""Clean rating data, recommend books and compare tabular models on Apache Spark."""

__version__ = "0.1.0"
