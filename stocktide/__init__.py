"""Ingest, consolidate and report on warehouse stock with Apache Spark."""

__version__ = "0.2.0"
