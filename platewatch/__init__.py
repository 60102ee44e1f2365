"""Food-inspection ingestion, analytics and risk models on Apache Spark."""

__version__ = "0.1.0"
