"""Models trained on play times."""
