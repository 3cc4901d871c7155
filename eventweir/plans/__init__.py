"""Batch jobs, grouped by the team that consumes their output."""
