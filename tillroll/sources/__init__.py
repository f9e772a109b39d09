"""Readers for the raw invoice log and landing export files, and table writers."""
