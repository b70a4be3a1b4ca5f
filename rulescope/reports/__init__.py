"""Metrics, dashboard tables and audits."""
