"""Column-level building blocks: placeholders, ratios, flags, row statistics and moments."""
