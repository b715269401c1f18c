"""Column expressions for cleansing, strict parsing, exact money arithmetic and dates."""
