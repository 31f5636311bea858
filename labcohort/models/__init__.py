"""Models trained on historical laboratory data."""
