"""Utilities that keep ordered and iterative computations distributed, even on skewed data."""
