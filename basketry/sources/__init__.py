"""Sources and sinks: Parquet tables, landing CSV text, CSV export, JDBC and the snapshot store."""
