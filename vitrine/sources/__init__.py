"""Data sources and sinks: tables, topics, CSV directories and individual files."""
