"""Cleaning, deduplicating, screening and encoding text corpora for model training."""
