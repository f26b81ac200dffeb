"""Prepare text corpora for language model training: filtering, deduplication, anonymization and output."""
