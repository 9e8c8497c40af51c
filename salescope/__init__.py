"""Retail sales analytics on Spark.

Loads a sales fact table month by month through SOURCE, DEV and PROD tiers
with data-quality gates and all-or-nothing promotion, shapes it into a star
schema, filters it by territory or management chain, and computes the
measures and report datasets of a retail BI model as ordinary DataFrames.
"""

__version__ = "0.1.0"
