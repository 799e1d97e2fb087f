"""Finding and redacting credentials with built-in functions only."""
