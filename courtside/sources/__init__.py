"""I/O for source tables, CSV files, delivery folders and warehouse tables."""
