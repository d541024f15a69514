"""Sources and sinks: parquet tables, uploaded CSV files, the run results store."""
