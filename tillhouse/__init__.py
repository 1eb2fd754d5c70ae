"""Turn an online shop's operational tables into a reporting warehouse with Spark."""

__version__ = "0.1.0"
