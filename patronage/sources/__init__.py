"""Reading raw tables with their declared schemas, and writing results."""

from patronage.sources.tables import TABLE_SCHEMAS, read_table, scan_csv, scan_parquet, scan_table
from patronage.sources.sinks import export_csv, read_json_report, stored, write_json_report, write_table

__all__ = ["TABLE_SCHEMAS", "read_table", "scan_csv", "scan_parquet", "scan_table",
           "export_csv", "read_json_report", "stored", "write_json_report", "write_table"]
