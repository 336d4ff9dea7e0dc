"""Persisted results updated incrementally from new batches of invoice lines, without rereading earlier ones."""
