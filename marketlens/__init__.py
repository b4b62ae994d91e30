"""Marketplace listing analytics on Spark.

Turns landed marketplace search pages (a JSON API and rendered HTML) and product
pages into clean, classified listings, keeps a current product catalog and a daily
price history, and reports on both. Everything is expressed with DataFrames so that
Catalyst plans the work and it scales out with the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
