"""Structured Streaming jobs over arriving feed batch files and landing CSV files."""
