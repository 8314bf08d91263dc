"""retailstar: a Spark-native retail sales warehouse.

The library enriches sales transaction lines with customer and product master
data (in batch or as a Structured Streaming job), loads the result into a star
schema of five dimensions and one fact with stable surrogate keys and
replay-safe writes, checks the schema's integrity, and answers a set of
analytical reports over it.  Every step is plain DataFrame code, so Catalyst
plans the joins, aggregations and windows and the work scales with the cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
