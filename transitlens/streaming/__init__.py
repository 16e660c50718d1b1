"""Structured Streaming jobs: continuous ingestion and running reports."""
