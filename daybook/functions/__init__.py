"""Column expressions for the text, number, time, JSON and CSV formats used by the feeds."""
