"""Keyed-state operators and recovery-metadata jobs for PySpark."""

__version__ = "0.1.0"
