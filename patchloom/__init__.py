"""Patchloom turns nested monthly security bulletins into flat tables, reports and analyses on Spark."""

__version__ = "0.1.0"
