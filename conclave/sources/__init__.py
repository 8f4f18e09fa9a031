"""Sources and sinks: CSV files, keyed result tables and saved models."""
