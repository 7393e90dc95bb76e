"""Schemas, readers, landed-document flattening, incremental loads and sinks."""

from chainmart.sources.tables import TableSet, read_table
from chainmart.sources.workspace import work_dir

__all__ = ["TableSet", "read_table", "work_dir"]
