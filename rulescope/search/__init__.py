"""Batch keyword, semantic and hybrid search over abstracts."""
