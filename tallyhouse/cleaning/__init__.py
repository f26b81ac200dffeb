"""Clean the three raw feeds into typed, deduplicated rows."""
