"""Tickfold: publish, store and analyse streams of crypto-asset quotes with PySpark."""

__version__ = "0.1.0"
