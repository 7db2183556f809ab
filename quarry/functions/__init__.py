"""Column-level helpers: hashing, number parsing, text and vector arithmetic."""
