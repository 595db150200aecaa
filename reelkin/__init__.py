"""Collaborative filtering for movie ratings, built on Spark DataFrames."""

__version__ = "0.1.0"
