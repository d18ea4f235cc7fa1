"""Load, clean, summarise and validate retail sales transactions with Apache Spark."""

__version__ = "0.1.0"
