"""Column expressions: text, HTML, URLs, dates and statistics."""
