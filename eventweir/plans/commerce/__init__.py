"""Orders, payments and products."""
