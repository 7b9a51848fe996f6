"""Column expressions: arithmetic, text, date/time and probability helpers."""
