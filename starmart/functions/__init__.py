"""Column functions: strict conversions, text canonicalisation, ids, labels."""
