"""Entity resolution for duplicate customers and products that exact deduplication misses."""
