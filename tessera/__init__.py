"""Tessera: rating analytics and recommendations, movie-catalog reports and
edits, attendance payroll, and table extraction from stored web pages, as
Spark DataFrame jobs."""

__version__ = "0.1.0"
