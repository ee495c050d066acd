"""Readers, writers and the per-run workspace that jobs write their tables into."""

from sparkwrangle.sources.tables import read_table, table_path
from sparkwrangle.sources.workspace import Workspace

__all__ = ["Workspace", "read_table", "table_path"]
