"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_when(
    cases: Sequence[tuple[Column, Column | str]], otherwise: Column | str
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    return reduce(
        lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0])
    ).otherwise(otherwise)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if a nested lambda references it for every element."""
    return F.transform(F.array(value), func)[0]


def held_out(n_folds: int) -> Column:
    """Return whether doc_id hashes to the first of `n_folds` folds. Deterministic across runs and engines."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 0
