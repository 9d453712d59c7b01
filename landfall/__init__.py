"""Continuous JSON file ingestion on Spark, with the audits and reports needed to operate it."""

__version__ = "0.1.0"
