"""Training-data operators: deduplication, filtering, search, mixing and tokenising."""
