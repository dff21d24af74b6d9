"""Reading extracts and seeds, and the table store that jobs write to."""

from stockledger.sources.extracts import RawTables, read_table
from stockledger.sources.store import TableStore

__all__ = ["RawTables", "TableStore", "read_table"]
