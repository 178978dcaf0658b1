"""Sources and sinks: raw deliveries in, bronze snapshots out."""

from lectern.sources.files import add_lineage, scan_json_documents, scan_parquet, scan_text_lines
from lectern.sources.tables import read_source

__all__ = ["read_source", "scan_parquet", "scan_json_documents", "scan_text_lines", "add_lineage"]
