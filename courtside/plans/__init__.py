"""Batch jobs that maintain persisted tables: staged rebuilds, delivery ingestion, feed merges and season backfills."""
