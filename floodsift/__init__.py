"""Network flow analytics and flood detection on Apache Spark."""

__version__ = "0.1.0"
