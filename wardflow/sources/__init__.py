"""Event sources and sinks: files, catalog tables, databases and topics."""
