"""Credit-risk feature, label, scoring and monitoring tables on Apache Spark."""

__version__ = "0.1.0"
