"""Sources and sinks: layer tables, CSV files, JDBC databases and the run log."""
