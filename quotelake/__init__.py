"""A Spark data lake for periodic market snapshots, from API ingestion to dashboard analytics."""

__version__ = "0.1.0"
