"""Kerbside: cleaning, pattern analysis and hotspot detection for road violations, on Spark."""

__version__ = "0.1.0"
