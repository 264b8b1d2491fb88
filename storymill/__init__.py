"""Ingest, validate, store and analyse stories from a link-sharing site with Apache Spark."""

__version__ = "0.2.0"
