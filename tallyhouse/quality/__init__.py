"""Data quality: feed profiling, cleaning metrics and reconciliation checks."""
