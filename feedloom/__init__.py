"""Feedloom: Spark jobs that turn tweet and news feeds into tables, labels and models."""

__version__ = "0.1.0"
