"""Data sources and sinks: JSON file stages, input tables and stored tables."""
