"""shopstream: e-commerce transaction analytics on Spark.

The package turns a broker topic of JSON sales transactions into checked,
typed rows, keeps the latest version of each transaction, maintains sales
totals by category, day and month, and publishes keyed tables and a JSON
document index.  Every job is a DataFrame plan; the same operators serve
batch backfills and Structured Streaming queries.
"""

__version__ = "0.1.0"
