"""Readers of the landed raw tables and files, and writers of the layers."""
from fundlake.sources.tables import RawTables, read_raw

__all__ = ["RawTables", "read_raw"
           ]
