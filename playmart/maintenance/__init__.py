"""Maintenance after insert-only loads: clean up stale and duplicate dimension rows and duplicate events."""
