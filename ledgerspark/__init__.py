"""Financial statement data on Spark: from paginated API responses to a star schema and reports."""

__version__ = "0.1.0"
