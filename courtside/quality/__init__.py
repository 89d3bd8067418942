"""Data-quality checks on the sources, and the validated games and plays left after excluding invalid records."""
