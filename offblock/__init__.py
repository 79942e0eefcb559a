"""Flight-delay analytics on Spark: ingestion, features, models, evaluation and scoring."""

__version__ = "0.2.0"
