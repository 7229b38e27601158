"""Operators for preparing language-model training data: deduplication, sampling, scoring, sharding, archives."""
