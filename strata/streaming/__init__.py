"""Structured Streaming jobs over landing folders: bronze landing, de-duplication and a
continuously upserted latest-state table.  Each is restartable from its checkpoint and
writes through idempotent per-batch commits."""
