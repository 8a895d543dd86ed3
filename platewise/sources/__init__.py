"""Sources: Parquet tables, raw CSV exports and the event topic."""
