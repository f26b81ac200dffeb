"""Read CSV feeds, JSON documents and Parquet tables, and publish tables atomically."""
