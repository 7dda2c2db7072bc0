"""Column expressions: geometry, tag projections and value classes."""
