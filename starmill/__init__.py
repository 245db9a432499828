"""Clean dirty tabular feeds on Spark, load them into a star schema and report on it."""

__version__ = "0.1.0"
