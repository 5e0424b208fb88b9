"""Structured Streaming versions of the Bronze load and the Silver build, and running summaries."""
