"""Data sources and sinks: declared input tables, raw landed files and stored tables."""
