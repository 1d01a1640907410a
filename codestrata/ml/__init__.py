"""Preprocessing filters, models and model evaluation built on MLlib."""
