"""Readers and writers: typed Parquet scans, JDBC, dictionary JSON, versioned tables."""
