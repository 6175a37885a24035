"""Retail wine price analytics on Spark: from captured shop pages to comparable prices."""

__version__ = "0.1.0"
