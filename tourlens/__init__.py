"""tourlens: order and browsing analytics for a group-tour retailer, on Spark.

The library joins orders and page views to daily product snapshots, measures how
closely purchases follow what customers viewed beforehand, removes click-farming
and travel-agent orders, and turns key/value tables into model-ready features.
Every job is a composition of DataFrame, Spark SQL and Structured Streaming
operations, so Catalyst plans it and the work spreads over the cluster.
"""

__all__ = ["config", "session", "jobs"]
