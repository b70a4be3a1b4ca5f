"""Data sources: input tables, API pages, payload folders and the document store."""
