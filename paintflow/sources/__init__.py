"""Readers for the plant's source tables and message streams."""

from paintflow.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
