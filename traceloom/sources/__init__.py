"""Data sources and sinks: tables, topics and file directories."""
