"""Halfstar: analyse and predict movie ratings with PySpark."""

__version__ = "0.1.0"
