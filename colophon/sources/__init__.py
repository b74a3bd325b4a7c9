"""Sources and sinks: typed table scans, report grids, stored tables and refreshes."""
