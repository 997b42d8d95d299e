"""Exchange-rate and subscription-billing analytics on Apache Spark."""

__version__ = "0.1.0"
