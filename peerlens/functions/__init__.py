"""Column expressions: cleaning rules, tier ladders, ratios, JSON member access, address checks."""
