"""Tillhouse: a data warehouse for a retail chain, built with plain Spark jobs."""

__version__ = "0.1.0"
