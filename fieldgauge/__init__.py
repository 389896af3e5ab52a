"""Spark jobs for completeness scoring of nested field-trial documents."""

__version__ = "0.1.0"
