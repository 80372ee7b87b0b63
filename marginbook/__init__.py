"""Marginbook: a profit data mart for a mobile-wallet provider, built with PySpark."""

__version__ = "0.1.0"
