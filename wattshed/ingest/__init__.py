"""Raw file ingestion: record parsing, schema inference and file validation."""
