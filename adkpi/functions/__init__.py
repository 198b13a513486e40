"""Column expressions: cell parsing, division policies and card labels."""
