"""Spark pipeline that computes the compensation a city owes businesses for street closures."""

__version__ = "0.1.0"
