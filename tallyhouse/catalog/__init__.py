"""The nested product catalog: documents with free-form specs and embedded reviews."""
