"""Rank and profile large graphs on Spark, and analyse benchmark results."""

__version__ = "0.1.0"
