"""Data quality checks for raw records and stored events."""
