"""valora: rate entities and price them from per-season history and auction records, on Spark."""

__version__ = "0.1.0"
