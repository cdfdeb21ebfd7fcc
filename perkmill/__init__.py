"""Spark jobs that turn posts about restaurant deals into ranked, geocoded, labelled tables."""

__version__ = "0.2.0"
