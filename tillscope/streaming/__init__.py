"""Structured Streaming jobs that incrementally update stored results and resume after a restart."""
