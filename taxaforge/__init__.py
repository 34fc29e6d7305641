"""Microbiome abundance tables, disease cohorts and classifier selection on Spark."""

__version__ = "0.1.0"
