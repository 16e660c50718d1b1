"""Reusable DataFrame operators.  Each takes and returns DataFrames, never
collects, and keeps to built-in expressions."""
