"""Batch and streaming purchase analytics and ad attribution on Spark."""

__version__ = "0.2.0"
