"""Test that operators match native Spark and keep partitions balanced when one key holds a third of the rows."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.functions.clock import DAY, HOUR
from playmart.operators.fuzzy import probe_keys, segment_keys
from playmart.operators.guards import anti_join_existing, where_not_in, with_not_in
from playmart.operators.ids import with_dense_ids, with_surrogate_ids
from playmart.operators.joins import skew_join
from playmart.operators.pairs import generate_bucket_pairs, tiled_join
from playmart.operators.periods import DayRanges
from playmart.operators.sequences import aggregate_with_neighbors, with_row_numbers
from playmart.operators.sizes import estimate_size_bytes
from playmart.operators.skew import hot_keys, with_group_aggregate
from tests.plain_python import edit_distance
from tests.support import assert_same_rows, get_physical_plan, settings


@pytest.fixture
def skewed(spark):
    """Skewed data: key 0 holds a third of the rows, and some keys are null. Some hours have many rows, others one."""
    return spark.range(0, 6000, 1, 8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 1 THEN id % 500 END AS key",
        f"(id - 3000) * abs(id - 3000) * {HOUR} div 9000 AS at",
        "nullif(id % 7, 0) AS value",
    )


@pytest.fixture
def fixed_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def max_partition_fraction(df, partition_col=None) -> float:
    sizes = [
        size
        for _, size in df.groupBy(
            F.spark_partition_id() if partition_col is None else partition_col
        )
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, skewed, at_scale, how):
    lookup = spark.range(600).selectExpr(
        "int(nullif(id % 300, 7)) AS key", "id AS found"
    )
    assert len(hot_keys(skewed, ["key"])) == 1
    assert_same_rows(
        skew_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed, at_scale, fixed_partitions
):
    lookup = spark.range(500).selectExpr("id AS key", "id AS found")
    assert max_partition_fraction(skewed.join(lookup, "key")) > 0.33
    assert max_partition_fraction(skew_join(skewed, lookup, ["key"])) < 0.25


@pytest.mark.parametrize("how", ["inner", "left_anti"])
@pytest.mark.parametrize(("repeats", "is_broadcast"), [(1, True), (2000, False)])
def test_lookup_is_not_broadcast_when_large_after_decompression(
    spark, tmp_path, how, repeats, is_broadcast
):
    key_exprs = ["id % 1000 AS key", f"repeat('la', {repeats}) AS title"]
    spark.range(0, 1000, 1, 1).selectExpr(*key_exprs).write.parquet(
        str(tmp_path / "lookup")
    )
    df = spark.range(50_000).selectExpr(*key_exprs)
    lookup = spark.read.parquet(str(tmp_path / "lookup"))
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": str(2 * estimate_size_bytes(lookup))},
    ):
        joined = skew_join(df, lookup, ["key", "title"], how)
        assert ("Broadcast" in get_physical_plan(joined)) == is_broadcast
        assert joined.count() == 50_000 * (how == "inner")


def test_lookup_is_broadcast_only_when_known_to_be_small(spark, skewed):
    small_lookup, large_lookup = (
        spark.range(size).selectExpr("id AS key") for size in (500, 10**12)
    )
    assert "Broadcast" in get_physical_plan(
        skew_join(skewed, small_lookup, ["key"], "left")
    )
    assert "Broadcast" not in get_physical_plan(
        skew_join(skewed, large_lookup, ["key"], "left")
    )


@pytest.mark.parametrize(
    "members", ["false", "key IN (1, 3)", "key = 1 OR key IS NULL", "key IS NULL"]
)
def test_not_in_operators_match_sql_semantics(spark, at_scale, members):
    probes = spark.sql("SELECT explode(array(1, 1, 2, NULL)) AS key")
    existing = spark.sql("SELECT explode(array(1, 1, 3, NULL)) AS key").filter(members)
    sql_result = spark.sql(
        "SELECT * FROM {probes} WHERE key NOT IN (SELECT * FROM {stored})",
        probes=probes,
        stored=existing,
    )
    values = {key for (key,) in existing.collect()}
    expected = [
        (
            key,
            (
                False
                if key in values - {None}
                else None if values and None in {key, *values} else True
            ),
        )
        for (key,) in probes.collect()
    ]
    assert_same_rows([(key,) for key, is_absent in expected if is_absent], sql_result)
    assert_same_rows(with_not_in(probes, "key", existing, "verdict"), expected)
    if None not in values:
        assert_same_rows(where_not_in(probes, "key", existing), sql_result)


def test_anti_join_existing_matches_native_anti_join(skewed, at_scale):
    df = skewed.withColumn("at", F.when(F.isnotnull("value"), F.col("at")))
    existing = df.filter(f"value < 4 AND pmod(at div {DAY}, 3) = 0")
    expected = df.join(existing, ["key", "at"], "left_anti")
    assert_same_rows(anti_join_existing(df, existing, ["key", "at"], "at"), expected)


@given(st.sets(st.integers(-100, 100)))
def test_day_ranges_cover_all_days_with_bounded_span_count(days):
    spans = DayRanges(days).spans
    assert len(spans) <= 16
    assert all(
        any(low <= day * DAY and (day + 1) * DAY - 1 <= high for low, high in spans)
        for day in days
    )


def test_day_ranges_margin_includes_adjacent_days():
    assert DayRanges([0, 6]).numbers() == {0, 6}
    assert DayRanges([0, 6]).numbers(margin_days=1) == {-1, 0, 1, 5, 6, 7}


def test_hot_key_count_is_not_capped(spark, at_scale):
    with settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert (
            len(hot_keys(spark.range(45_000).selectExpr("id % 1500 AS key"), ["key"]))
            == 1500
        )


def test_many_partitions_do_not_exhaust_surrogate_ids(spark):
    result = with_surrogate_ids(
        spark.range(0, 3000, 1, 1000), "number", spark.range(7).toDF("number")
    )
    ids = {row.number for row in result.collect()}
    assert len(ids) == 3000 and min(ids) > 6 and max(ids) < 64 * 3000


def test_skewed_group_with_identical_timestamps_is_split_across_partitions(
    spark, at_scale, fixed_partitions
):
    df = spark.range(0, 4000, 1, 8).selectExpr("0 AS key", "0L AS at", "id")
    result = aggregate_with_neighbors(df, ["key"], ["at", "id"], following=("id", 1))
    assert_same_rows(
        result.select("id", "following"),
        zip(range(4000), [*range(1, 4000), None], strict=True),
    )
    assert max_partition_fraction(result) < 0.55


def test_tiled_join_spreads_two_sided_skew_across_tasks(spark):
    left, right = (
        spark.range(0, 2000, 1, 1).selectExpr("id < 1990 AS key", f"id AS {name}")
        for name in "ab"
    )
    joined = tiled_join(left, right, "key")
    assert joined.count() == 1990**2 + 10**2 and max_partition_fraction(joined) < 0.3


def test_dense_ids_follow_sort_order_and_split_ties_across_partitions(
    skewed, fixed_partitions
):
    result = with_dense_ids(skewed.select("key"), "id", ["key"])
    keys = sorted(
        (key for (key,) in skewed.select("key").collect()),
        key=lambda key: -1 if key is None else key,
    )
    assert_same_rows(result, enumerate(keys))
    assert (
        max_partition_fraction(result.withColumn("file", F.input_file_name()), "file")
        < 0.25
    )


def test_neighbors_in_skewed_group_match_lead_and_lag(skewed, at_scale):
    offset_specs = {"before": ("value", -1), "next": ("value", 1), "third": ("at", 3)}
    window = Window.partitionBy("key").orderBy("at")
    expected = skewed.withColumns(
        {name: F.lead(*spec).over(window) for name, spec in offset_specs.items()}
    )
    assert_same_rows(
        aggregate_with_neighbors(
            skewed, ["key"], ["at"], F.max("value").alias("value"), **offset_specs
        ),
        expected,
    )


def test_row_numbers_in_skewed_group_match_window_function(skewed, at_scale):
    df = skewed.filter(F.isnotnull("key"))
    expected = df.withColumn(
        "position", F.row_number().over(Window.partitionBy("key").orderBy("at"))
    )
    assert_same_rows(with_row_numbers(df, ["key"], "at", "position"), expected)


def test_group_aggregate_matches_window_function_without_partition_skew(
    skewed, at_scale, fixed_partitions
):
    totals = with_group_aggregate(skewed, ["key"], "total", F.sum("value"))
    assert_same_rows(
        totals,
        skewed.withColumn("total", F.sum("value").over(Window.partitionBy("key"))),
    )
    assert max_partition_fraction(totals.filter("total > 0")) < 0.25


def test_strings_within_two_edits_always_share_a_blocking_key(spark):
    texts = [
        "".join(letters)
        for size in range(8)
        for letters in itertools.product("a😀", repeat=size)
    ]
    texts += [
        "long way home",
        "ong way hom",
        "xxlong way home",
        "lon wayy home",
        "long wa hom",
        "long way homeee",
    ]
    df = spark.range(1).select(
        F.explode(F.split(F.lit(",".join(texts)), ",")).alias("text")
    )
    keyed_rows = df.select(
        "text", probe_keys("text", 2), segment_keys("text", 2)
    ).collect()
    for (left, probes, _), (right, _, segments) in itertools.product(
        keyed_rows, repeat=2
    ):
        assert set(probes) & set(segments) or edit_distance(left, right) > 2, (
            left,
            right,
        )


def test_each_bucket_pair_is_generated_once(spark):
    members = spark.range(303).selectExpr(
        "id", "id < 300 AS bucket", "if(id < 300, 300, 3) AS size"
    )
    expected = [
        *itertools.combinations(range(300), 2),
        *itertools.combinations(range(300, 303), 2),
    ]
    assert_same_rows(generate_bucket_pairs(members, ["bucket"], "id", "size"), expected)
