"""Building blocks for language-model training data: search, deduplication, filters, tokens, packing."""
