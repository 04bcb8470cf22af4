"""Load health monitoring reports."""
