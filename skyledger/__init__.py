"""Fleet utilization analytics on Apache Spark, from raw transponder snapshots to reports."""

__version__ = "0.1.0"
