"""Migrate and validate warehouse data with Spark."""

__version__ = "0.1.0"
