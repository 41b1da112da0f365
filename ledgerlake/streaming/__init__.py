"""Structured Streaming jobs: landed transaction files into Silver and daily Gold, and app events into a
deduplicated, parsed table, each resumable from its checkpoint."""
