"""Laboratory statistics for study operations and planning."""
