"""Storage for intermediate results and incrementally maintained tables."""
