"""Column expressions for field parsing, CSV tokenization, order measures and formatting."""
