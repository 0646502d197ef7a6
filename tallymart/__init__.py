"""Tallymart: Spark jobs for a wholesaler's nightly sales load, data marts and related workloads."""

__version__ = "0.1.0"
