"""Training-data operators: search, de-duplication, scoring, privacy and packing."""
