"""Validate raw JSON records against the event contracts and parse valid records into typed columns."""
