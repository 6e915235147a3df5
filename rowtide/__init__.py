"""Change-data-capture feeds, replicas and audits on Apache Spark."""

__version__ = "0.1.0"
