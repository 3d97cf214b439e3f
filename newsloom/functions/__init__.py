"""Column expressions for text, dates, markup, JSON-LD, character sets and exact arithmetic."""
