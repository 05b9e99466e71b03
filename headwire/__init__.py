"""Headwire: collect, store and serve news headlines with Apache Spark."""

__version__ = "0.2.0"
