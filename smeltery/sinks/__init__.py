"""Parquet table sinks: storage layout, atomic commits and table maintenance."""
