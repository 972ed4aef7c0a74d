"""Readers for the job inputs: Parquet tables, machine-message records and CSV export lines."""

from linepulse.sources.tables import read_table

__all__ = ["read_table"]
