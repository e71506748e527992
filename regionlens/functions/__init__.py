"""Column expressions: parsing of raw text and JSON, measures and labels."""
