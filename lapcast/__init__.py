"""Spark jobs that predict race order from timing data for any number of races."""

__version__ = "0.1.0"
