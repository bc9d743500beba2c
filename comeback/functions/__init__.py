"""Column helpers: exact rounding, date windows and distributed ranking."""
