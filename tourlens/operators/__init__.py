"""Reusable DataFrame operators: segment filters, joins and aggregates."""
