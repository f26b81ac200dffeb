"""Retail data preparation and analytics on Spark.

Cleans raw CSV feeds into normalized shop tables, loads staged rows into a star schema, and parses JSON documents
into a nested catalog. Reports, audits, streaming jobs and models run on top of all three.
"""

__version__ = "0.1.0"
