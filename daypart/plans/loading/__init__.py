"""Idempotent loading of staged files into raw and landing tables."""
