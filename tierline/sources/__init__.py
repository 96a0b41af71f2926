"""Reading and writing data: raw feeds, CSV exports, tables and snapshot versions."""
