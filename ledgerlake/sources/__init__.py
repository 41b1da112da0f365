"""Readers and writers: declared raw schemas, layered tables, partitioned datasets and compaction."""
