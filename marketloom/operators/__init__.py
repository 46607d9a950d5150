"""Batch operators: loading, integrity, reports, marts and their distributed building blocks."""
