"""Approximate queries with known error bounds, for when exact results are not worth the shuffle cost."""
