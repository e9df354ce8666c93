"""Ratings analytics and two-tower recommendation on Spark DataFrames."""

__version__ = "0.1.0"
