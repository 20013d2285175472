"""shelfcast: turn raw retail sales, stock, store and product tables into forecasting-ready data on Spark.

Operators are plain functions from DataFrame to DataFrame built from Spark's built-in expressions, so they chain
with ``DataFrame.transform`` and leave planning to Catalyst. ``shelfcast.plans`` holds the named jobs that read the
raw tables from a folder and produce the prepared tables and reports.
"""

__version__ = "0.1.0"
