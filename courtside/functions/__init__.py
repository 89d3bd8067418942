"""Column expressions. All are made of built-in functions, and none fails on a malformed value."""
