"""PII detection and redaction using regex patterns and a trained character-level tagger."""
