"""Sources and sinks: stored tables, landed listing pages and raw source tables."""
