"""Reading the raw retail tables: declared schemas, Parquet and CSV readers, typed loaders with quarantine."""

from shelfcast.sources.schemas import RAW_SCHEMAS
from shelfcast.sources.tables import read_csv_table, read_table

__all__ = ["RAW_SCHEMAS", "read_csv_table", "read_table"]
