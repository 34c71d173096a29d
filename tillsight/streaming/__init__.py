"""Weekly line-feed ingestion: batch audits, idempotent merges and Structured Streaming jobs."""
