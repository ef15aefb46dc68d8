"""Customer value analytics on Spark: from raw purchases and site events to scores, releases and monitoring."""

__version__ = "0.1.0"
