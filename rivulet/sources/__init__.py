"""Sources and sinks: Parquet tables, text files, topic captures, outputs."""

from rivulet.sources.tables import (from_local, random_int_table, read_table,
                                    stream_table, table_path)
from rivulet.sources.text import read_text

__all__ = [
    "from_local", "random_int_table", "read_table",
    "read_text", "stream_table", "table_path",
]
