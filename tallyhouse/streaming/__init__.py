"""Streaming jobs that incrementally update tables from directories of incoming Parquet files.

No job uses a watermark, because corrections arrive months late and must still be applied. Every job can be
restarted without losing or duplicating rows.
"""
