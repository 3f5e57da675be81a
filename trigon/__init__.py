"""trigon: triangle analytics for large edge tables and edge streams on Spark.

The library counts triangles exactly, keeps a reproducible fixed-size edge
sample of a growing graph and scales the sample's triangle count into an
estimate, reporting after every ingestion batch. Everything is expressed as
DataFrame plans so that Catalyst and adaptive execution plan the shuffles.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
