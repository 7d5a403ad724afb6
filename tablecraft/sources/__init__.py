"""Readers, writers and table layouts."""

from tablecraft.sources.tables import inline_table, read_table, read_tables, sql_over_views
from tablecraft.sources.workspace import shared_checkpoint_dir, work_dir

__all__ = ["inline_table", "read_table", "read_tables", "sql_over_views", "shared_checkpoint_dir", "work_dir"]
