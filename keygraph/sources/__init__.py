"""Reading input tables and writing result tables."""

from keygraph.sources.tables import read_table, write_table

__all__ = ["read_table", "write_table"]
