"""Column expressions for numbers, display formatting, JSON payloads and CSV text."""
