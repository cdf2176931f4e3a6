"""Erase the data of users who closed their accounts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import pages
from playmart.operators.frames import with_labels, union_all
from playmart.operators.joins import skew_join
from playmart.schemas import (
    SONGPLAYS,
    STAGING_EVENTS,
    USERS,
    PENDING_PLAYS,
    TableSpec,
    dated,
    define_table,
)
from playmart.storage.scratch import ScratchTable
from playmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

RECEIPTS = define_table(
    "erasure_receipts",
    "user_id bigint, table_name string, rows_erased bigint",
    primary_key=("user_id", "table_name"),
)

# Closed accounts are identified from staging, so erase it last to let a restarted run find the same users.
_ERASED_TABLES = (SONGPLAYS, USERS, dated(STAGING_EVENTS))


def erase_closed_account_rows(warehouse: Warehouse) -> DataFrame:
    """Delete closed accounts' rows from the staging, fact and user tables, and return all erasure receipts to date.

    Receipts are written before rows are deleted, so a restart neither loses nor changes them. Old table versions
    are vacuumed. Versions written by earlier runs are logged as warnings for the storage owner to expire.
    """
    events = warehouse.table(STAGING_EVENTS).read()
    receipts = warehouse.ensure(RECEIPTS)
    closure_events = events.filter(
        (F.col("page") == pages.CLOSE_ACCOUNT) & F.isnotnull("user_id")
    )
    with ScratchTable(
        closure_events.select("user_id").distinct(), size=F.count("*")
    ) as closed_accounts:
        if closed_accounts.metrics["size"]:
            row_counts = union_all(
                _count_rows(warehouse, spec, closed_accounts.rows)
                for spec in _ERASED_TABLES
            )
            receipts.append(
                row_counts.join(
                    receipts.read(), list(RECEIPTS.primary_key), "left_anti"
                )
            )
            warehouse.table(PENDING_PLAYS).drop()
            for table in map(warehouse.table, _ERASED_TABLES):
                table.replace(
                    skew_join(
                        table.read(), closed_accounts.rows, ["user_id"], "left_anti"
                    )
                )

    for table in map(warehouse.table, (*_ERASED_TABLES, PENDING_PLAYS)):
        table.reclaim()
        for folder in table.unused_folders():
            logger.warning("%s may still hold erased rows", folder)
    return union_all(
        receipts.read()
        .filter(F.col("table_name") == spec.name)
        .withColumn(
            "table_rows", warehouse.table(spec).read().agg(F.count("*")).scalar()
        )
        for spec in _ERASED_TABLES
    )


def _count_rows(warehouse: Warehouse, spec: TableSpec, users: DataFrame) -> DataFrame:
    user_rows = skew_join(warehouse.table(spec).read(), users, ["user_id"], "left_semi")
    counts = users.join(
        user_rows.groupBy("user_id").agg(F.count("*").alias("rows_erased")),
        "user_id",
        "left",
    )
    return with_labels(counts.fillna({"rows_erased": 0}), table_name=spec.name)
