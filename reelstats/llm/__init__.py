"""Training-corpus operators: cleaning, deduplication, mixing, packing and archive formats."""
