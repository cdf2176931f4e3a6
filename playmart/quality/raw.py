"""Data quality checks on raw JSON records, for issues that do not fail a load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import json_text
from playmart.functions.text import truncate_bytes
from playmart.operators.frames import with_labels, union_all
from playmart.schemas import MAX_TEXT_BYTES, TableSpec
from playmart.sources.parsing import Source
from playmart.storage.scratch import ScratchTable


def find_truncated_values(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Find strings that are truncated when loaded by field name, and return the truncated text and byte lengths."""
    text, columns = F.col("text"), spec.text_columns
    is_truncated = F.when(
        F.octet_length("value") > MAX_TEXT_BYTES,
        json_text.is_string_field(text, F.col("column_name")),
    )
    return (
        records.filter(F.octet_length(text) > MAX_TEXT_BYTES)
        .select(
            "record_id",
            text,
            F.posexplode(json_text.extract_fields(text, columns)).alias(
                "position", "value"
            ),
        )
        .withColumn("column_name", F.lit(columns)[F.col("position")])
        .filter(is_truncated)
        .withColumn("kept_text", truncate_bytes(F.col("value"), MAX_TEXT_BYTES))
        .withColumns(
            {
                "bytes_before": F.octet_length("value"),
                "bytes_after": F.octet_length("kept_text"),
            }
        )
        .drop("text", "position", "value")
    )


def profile_json_fields(sources: Mapping[str, Source]) -> DataFrame:
    """Count valid records and deliveries per source and top-level field, and flag the fields that are loaded."""
    records = union_all(
        with_labels(source.records, source=name) for name, source in sources.items()
    )
    # Pre-aggregate by field list, since nearly all records in a delivery have the same fields.
    field_list_counts = records.groupBy(
        "source", "delivery_id", json_text.field_names(F.col("text")).alias("fields")
    ).count()
    # Append a null field name to every object to get the total record count in the same pass.
    field_names = F.array_append("fields", F.lit(None).cast("string"))
    field_counts = ScratchTable(
        field_list_counts.withColumn("field_name", F.explode(field_names))
        .groupBy("source", "field_name")
        .agg(
            F.sum("count").alias("records"),
            F.count_distinct("delivery_id").alias("deliveries"),
        ),
        **{
            name: F.max(F.when(F.col("source") == name, F.col("records")))
            for name in sources
        },
    )
    return union_all(
        field_counts.rows.filter((F.col("source") == name) & F.isnotnull("field_name"))
        .withColumn("share", F.col("records") / field_counts.metrics[name])
        .withColumn("mapped", F.col("field_name").isin(source.form.fields))
        for name, source in sources.items()
    )
