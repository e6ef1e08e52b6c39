"""Sources and sinks: raw export scans and the versioned Parquet warehouse."""

from recallkit.sources.exports import load_sources, scan_collection, scan_table, table_path
from recallkit.sources.sqlite_collection import CollectionSource, scan_sqlite_collection
from recallkit.sources.warehouse import Warehouse

__all__ = [
    "CollectionSource",
    "Warehouse",
    "load_sources",
    "scan_collection",
    "scan_sqlite_collection",
    "scan_table",
    "table_path",
]
