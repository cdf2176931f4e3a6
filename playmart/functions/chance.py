"""Deterministic pseudorandom values that are stable across task retries and job reruns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def deterministic_uniform(seed: int, *columns: str) -> Column:
    """Hash the seed and column values to a uniformly distributed number between 0 and 1."""
    return F.xxhash64(F.lit(seed), *columns) / 2.0**64 + 0.5
