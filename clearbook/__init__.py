"""Clearbook: validated, deduplicated and reconciled payment data on Apache Spark."""

__version__ = "0.1.0"
