"""Column expressions for periods, product lists, scores and version numbers."""
