"""Typed views over the raw table."""
