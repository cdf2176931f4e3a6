"""Row counts, metrics and column metadata for stored warehouse tables."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import union_all
from playmart.plans.etl import StepResult
from playmart.schemas import WAREHOUSE_TABLES, TableSpec
from playmart.storage.warehouse import Warehouse

_COLUMN_METADATA_SCHEMA = "array<struct<column_name string, ordinal int, data_type string, required boolean, primary_key boolean>>"

# Staging tables have no primary keys, so distinct key counts use these columns instead.
_STAGING_KEYS = {"staging_events": ("ts",), "staging_songs": ("song_id",)}


def compute_table_metrics(
    warehouse: Warehouse, spec: TableSpec, **aggregates: Column
) -> DataFrame:
    """Return one row with the table name and aggregates, pinned to the table version at call time."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        warehouse.table(spec)
        .read()
        .agg(F.lit(spec.name).alias("table_name"), *agg_exprs)
    )


def count_table_rows(
    warehouse: Warehouse, column: str, specs: Iterable[TableSpec] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return the current row count of each table in `column`."""
    return union_all(
        compute_table_metrics(warehouse, spec, **{column: F.count("*")})
        for spec in specs
    )


def summarize_run(warehouse: Warehouse, results: Iterable[StepResult]) -> DataFrame:
    """Return the status of each step, with its table's current row count and distinct key count."""
    return union_all(
        compute_table_metrics(
            warehouse,
            result.table,
            status=F.lit(result.status),
            row_count=F.count("*"),
            distinct_keys=F.count_distinct(
                *_STAGING_KEYS.get(result.table.name, result.table.primary_key)
            ),
        )
        for result in results
    )


def describe_tables(
    warehouse: Warehouse, specs: Iterable[TableSpec] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return one row per column with its stored position, type and constraints, and its table's row count."""

    def describe_table(spec: TableSpec) -> DataFrame:
        stored_spec = warehouse.table(spec).stored_spec
        columns = [
            {
                "column_name": name,
                "ordinal": ordinal,
                "data_type": data_type,
                "required": name in stored_spec.required,
                "primary_key": name in stored_spec.primary_key,
            }
            for ordinal, (name, data_type) in enumerate(
                stored_spec.columns.items(), start=1
            )
        ]
        metadata = F.from_json(F.lit(json.dumps(columns)), _COLUMN_METADATA_SCHEMA)
        return compute_table_metrics(warehouse, spec, row_count=F.count("*")).select(
            "table_name", F.inline(metadata), "row_count"
        )

    return union_all(map(describe_table, specs))
