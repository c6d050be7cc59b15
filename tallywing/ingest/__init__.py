"""Data ingestion: parsing, validation and incremental loading."""
