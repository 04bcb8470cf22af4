"""Inspecting staged files in place, before they are loaded."""
