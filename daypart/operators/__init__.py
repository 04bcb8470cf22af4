"""Skew-resistant DataFrame operators that Spark lacks, designed so that no hot key lands in a single task."""
