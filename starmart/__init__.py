"""starmart: a Spark-native retail analytics engine.

Raw retail feeds (customers, products, order lines) are cleaned into typed
silver tables, modelled as a star schema (three dimensions and a sales fact),
flattened into an analytics table and queried by a filtered report.  Every
step is a lazy DataFrame transformation; only the sinks and the quality gate
start Spark jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
