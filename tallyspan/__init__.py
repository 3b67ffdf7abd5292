"""Frequency and spread analytics on Spark: word counts, class counts and distances between points."""

__version__ = "0.1.0"
