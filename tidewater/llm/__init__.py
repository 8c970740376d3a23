"""Training-data preparation for language models: cleaning, deduplication, scoring, packing."""
