"""eventmart: podcast listening analytics on Spark.

Raw listening events, users and episodes are landed as text (bronze), validated,
typed, deduplicated and enriched into a date-partitioned wide table (silver), and
aggregated into marts and reports (gold). Every step is a DataFrame transformation
built from Spark's own functions, so Catalyst can push filters, prune columns and
plan shuffles for the whole chain.
"""

__version__ = "0.1.0"
