"""Retail and questionnaire data mining on Spark DataFrames."""

__version__ = "0.1.0"
