"""Operators for preparing language-model training data: deduplication, quality,
secrets, licenses, mixing, sharding, tokens and vector search over whole tables."""
