"""Readers: stored tables by name, and delivered CSV files as text lines or files."""
