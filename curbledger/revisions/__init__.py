"""Incremental merges, history tracking, restatements and backfills."""
