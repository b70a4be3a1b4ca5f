"""Structured Streaming jobs that incrementally update tables to match a full rebuild."""
