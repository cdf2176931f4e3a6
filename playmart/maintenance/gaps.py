"""Backfill dimension rows for orphaned fact keys.

The fact table is committed first, so a run that stops right afterwards leaves orphaned keys, and inner joins to the
dimension silently drop their plays. Each key gets its staged rows if there are any, or otherwise an inferred member
until an insert finds the key in staging. Null keys are skipped: plays with no song or time still need an outer join.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import calendar_units
from playmart.operators.concurrency import run_concurrently
from playmart.operators.joins import skew_join
from playmart.plans.star import StagingData
from playmart.schemas import DIMENSION_TABLES, SONGPLAYS, SONGS, TIME, USERS, TableSpec
from playmart.storage.scratch import ScratchTable
from playmart.storage.tables import WriteResult
from playmart.storage.warehouse import Warehouse


def fill_gaps(warehouse: Warehouse, staging: StagingData) -> list[WriteResult]:
    """Backfill all four dimensions. Inferred members are also tracked in `<dimension>_stand_ins`."""
    songplays = warehouse.table(SONGPLAYS).read()

    def backfill_dimension(spec: TableSpec) -> WriteResult:
        table = warehouse.ensure(spec)
        key_cols = list(spec.primary_key)
        if spec == TIME:
            # All time attributes derive from the timestamp, so the inferred row is already complete.
            return table.append(build_inferred_members(spec, songplays, table.read()))
        with (
            ScratchTable(
                build_inferred_members(spec, songplays, table.read())
            ) as missing,
            ScratchTable(
                skew_join(staging.offered_to(spec), missing.rows, key_cols, "left_semi")
            ) as matched,
        ):
            inferred = warehouse.ensure(_inferred_members_spec(spec)).append(
                missing.rows.join(matched.rows, key_cols, "left_anti")
            )
            return table.append(matched.rows.unionByName(inferred.rows))

    return run_concurrently(
        warehouse.spark,
        [partial(backfill_dimension, spec) for spec in DIMENSION_TABLES],
    )


def replace_inferred_members(
    warehouse: Warehouse, spec: TableSpec, staging: StagingData
) -> None:
    """Replace inferred members with late-arriving staged rows, which inserts skip because the key already exists."""
    inferred_table = warehouse.table(_inferred_members_spec(spec))
    key_cols = list(spec.primary_key)
    if not (inferred_table.exists and inferred_table.paths):
        return
    table = warehouse.table(spec)
    active_inferred = inferred_table.read().intersect(table.read())
    with ScratchTable(
        skew_join(staging.offered_to(spec), active_inferred, key_cols, "left_semi"),
        size=F.count("*"),
    ) as matched:
        if matched.metrics["size"]:
            table.replace(
                skew_join(
                    table.read(), matched.rows, key_cols, "left_anti"
                ).unionByName(matched.rows)
            )
            inferred_table.replace(
                inferred_table.read().join(matched.rows, key_cols, "left_anti")
            )


def build_inferred_members(
    spec: TableSpec, songplays: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Build one row per missing key, with attributes inferred from the plays and nulls elsewhere.

    The inferred attributes are a user's latest known level, a song's smallest artist id, and all calendar units.
    """
    (key_col,) = spec.primary_key
    latest_level = F.max(F.when(F.isnotnull("level"), F.struct("start_time", "level")))[
        "level"
    ]
    inferred_attrs = {
        USERS.name: {"level": latest_level},
        SONGS.name: {"artist_id": F.min("artist_id")},
        TIME.name: calendar_units(key_col),
    }.get(spec.name, {})
    agg_exprs = (
        inferred_attrs.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in spec.columns.items()
        if name != key_col
    )
    candidates = songplays.filter(F.isnotnull(key_col)).groupBy(key_col).agg(*agg_exprs)
    return candidates.join(dimension.select(key_col).distinct(), key_col, "left_anti")


def _inferred_members_spec(spec: TableSpec) -> TableSpec:
    return replace(spec, name=f"{spec.name}_stand_ins")
