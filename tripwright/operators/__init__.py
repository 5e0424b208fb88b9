"""Reusable DataFrame operators: deduplication, incremental merge, lookups and data tests."""
