"""Reading and writing tables: declared schemas, Parquet tables partitioned
on disk, delimited text, databases, and small tables built from literals."""

from tessera.sources.frames import from_columns, from_ragged
from tessera.sources.schemas import SCHEMAS, schema_of
from tessera.sources.tables import load_table, read_table, save_table, work_folder

__all__ = [
    "SCHEMAS",
    "from_columns",
    "from_ragged",
    "load_table",
    "read_table",
    "save_table",
    "schema_of",
    "work_folder",
]
