"""Enrich abstracts with summaries, entities and topics using offline rules or a language model."""
