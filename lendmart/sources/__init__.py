"""Data sources and sinks: the ledger of source tables, Parquet tables and databases."""
