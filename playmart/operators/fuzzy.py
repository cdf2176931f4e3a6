"""Blocking keys for edit-distance joins, so that fuzzy matching avoids a cross join.

Uses the partition scheme of Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2012). If a string is split into k + 1
segments, k edits leave at least one of them intact and close to its original position. Two strings within k edits
therefore always share a value between `segment_keys` of one and `probe_keys` of the other.

Segment keys are not selective when thousands of strings share a segment, as with titles like "Untitled Track 1".
Those strings are instead joined on their deletion variants (the full string with up to k characters deleted),
since two strings within k edits also share at least one variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_join
from playmart.operators.pairs import tiled_join
from playmart.operators.sizes import get_shuffle_partitions
from playmart.storage.scratch import ScratchTable, materialize


def edit_distance_join(
    probe_df: DataFrame,
    probe_column: str,
    lookup_df: DataFrame,
    lookup_column: str,
    block_column: str,
    edits: int,
) -> DataFrame:
    """Join rows that match on `block_column` and whose `probe_column` and `lookup_column` are within `edits` edits.

    The output column `edits` holds the Levenshtein distance. The result may contain duplicate pairs.
    """
    sides = [
        (probe_df, probe_column, probe_keys),
        (lookup_df, lookup_column, segment_keys),
    ]
    left, right = (
        _with_blocking_key(df, block_column, key_fn(column, edits))
        for df, column, key_fn in sides
    )
    # A string has about length ** edits deletion variants, so they only pay off for buckets larger than that.
    is_hot = F.count("*") > F.pow(F.max(F.char_length(lookup_column)) + 1, edits)
    hot_buckets = right.groupBy("_key").agg(is_hot.alias("_crowded")).filter("_crowded")
    hot_keys = ScratchTable(hot_buckets, size=F.count("*"))

    def rekey_hot_rows(keyed_df: DataFrame, column: str) -> DataFrame:
        flagged = skew_join(keyed_df, hot_keys.rows, ["_key"], "left")
        hot_rows = (
            flagged.filter("_crowded")
            .drop("_key")
            .repartition(get_shuffle_partitions(keyed_df), block_column, column)
            .distinct()
        )
        rekeyed = _with_blocking_key(
            hot_rows, block_column, _deletion_variants(column, edits)
        )
        return materialize(
            flagged.filter(F.isnull("_crowded")).unionByName(rekeyed).drop("_crowded")
        )

    if hot_keys.metrics["size"]:
        left = rekey_hot_rows(left, probe_column)
        right = rekey_hot_rows(right, lookup_column)
    pairs = tiled_join(left.drop(block_column), right.drop(block_column), "_key").drop(
        "_key"
    )
    return pairs.withColumn(
        "edits", F.levenshtein(probe_column, lookup_column, edits)
    ).filter("edits >= 0")


def segment_keys(column: str, edits: int) -> Column:
    """Return an array with one key for each segment of the string."""
    return _segment_keys(
        column, edits, [(0, segment, 0) for segment in range(edits + 1)]
    )


def probe_keys(column: str, edits: int) -> Column:
    """Return an array of the possible keys for an intact segment of any string within `edits` edits."""
    offsets = range(-edits, edits + 1)
    alignments = [
        (length_diff, segment, shift)
        for length_diff in offsets
        for segment in range(edits + 1)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= edits - segment
    ]
    return F.array_distinct(_segment_keys(column, edits, alignments))


def _with_blocking_key(df: DataFrame, block_column: str, keys: Column) -> DataFrame:
    return df.withColumn("_key", F.explode(keys)).withColumn(
        "_key", F.xxhash64(block_column, "_key")
    )


def _deletion_variants(column: str, edits: int) -> Column:
    def generate_deletions(text: Column) -> Column:
        positions = F.sequence(F.lit(1), F.char_length(text) + 1)
        return F.transform(
            positions, lambda position: F.overlay(text, F.lit(""), position, 1)
        )

    variants = F.array(column)
    for _ in range(edits):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_deletions))
        )
    return variants


def _segment_keys(
    column: str, edits: int, alignments: list[tuple[int, int, int]]
) -> Column:
    """Return an array with one hash key per (length_diff, segment, shift) alignment.

    Segment boundaries are computed for a string `length_diff` characters shorter than this one, then offset by `shift`.
    """

    def build_key_expr(length_diff: int, segment: int, shift: int) -> str:
        length = f"(char_length(`{column}`) - ({length_diff}))"
        start, end = (
            f"({length} * {boundary} div {edits + 1})"
            for boundary in (segment, segment + 1)
        )
        return f"xxhash64({length}, {segment}, substring(`{column}`, int({start} + ({shift}) + 1), int({end} - {start})))"

    return F.array(*(F.expr(build_key_expr(*alignment)) for alignment in alignments))
