"""Structured Streaming jobs over landed files: feed ingest, daily totals, room samples."""
