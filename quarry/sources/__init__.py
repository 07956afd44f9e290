"""Table schemas, readers, writers and file-format ingestion."""
