"""Batch question answering: routing, document reading and response generation."""
