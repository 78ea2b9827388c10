"""Sources and sinks: Parquet tables, raw text lines, strict CSV ingest and report CSV output."""
