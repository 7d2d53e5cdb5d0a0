"""Sources and sinks: CSV files, topic messages, Parquet tables and their storage layout."""
