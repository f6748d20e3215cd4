"""Generic DataFrame operators: deduplication, lookups, checks, graphs, sketches."""
