"""Spark jobs that turn the history of software projects into tables, features and effort models."""

__version__ = "0.1.0"
