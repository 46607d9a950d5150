"""Structured Streaming jobs that keep tables up to date and resume without data loss or double counting."""
