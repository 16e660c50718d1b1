"""Readers that type the raw feeds, and sinks for typed tables."""
