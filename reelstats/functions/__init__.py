"""Column expressions: calendar features, title years, rating rules and split keys."""
