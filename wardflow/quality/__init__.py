"""Data quality checks for the sources: exports, uploads, loads, the event log and the topic."""
