"""Table readers, declared schemas and output writers."""

from staysight.sources.sinks import (
    checkpoint_dir,
    ensure_checkpoint_dir,
    materialize,
    output_path,
    published_folder,
    read_published,
    write_files,
    write_table,
)
from staysight.sources.tables import bind_notes, read_csv_table, read_table, spread, table_path

__all__ = [
    "bind_notes",
    "checkpoint_dir",
    "ensure_checkpoint_dir",
    "materialize",
    "output_path",
    "published_folder",
    "read_csv_table",
    "read_published",
    "read_table",
    "spread",
    "table_path",
    "write_files",
    "write_table",
]
