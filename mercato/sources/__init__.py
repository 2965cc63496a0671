"""Sources and sinks: stored tables, JSON landing files, documents and deltas."""
