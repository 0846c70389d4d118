"""Spark batch and streaming jobs for patient treatment event logs."""

__version__ = "0.1.0"
