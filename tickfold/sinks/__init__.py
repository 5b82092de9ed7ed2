"""Writers for Parquet tables, message logs, databases, search indexes and the audit trail."""
