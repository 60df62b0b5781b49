"""Reading and writing the pipeline's tables: Parquet tables, CSV interchange, the log and the ledger store."""
