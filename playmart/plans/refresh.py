"""Full refreshes that overwrite a star schema table from the current staging data.

Unlike an insert, a refresh does not fail on null required values. Those rows are quarantined in `<table>_set_aside`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.nulls import all_not_null
from playmart.functions.pages import is_play
from playmart.operators.concurrency import run_concurrently
from playmart.operators.ids import with_dense_ids
from playmart.operators.joins import skew_join
from playmart.operators.skew import with_group_aggregate
from playmart.plans import star
from playmart.schemas import (
    ARTISTS,
    PLAY_COLUMNS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    TableSpec,
    dated,
)
from playmart.storage.warehouse import Warehouse

BACKFILLED_SONGPLAYS = SONGPLAYS.plus(loaded_on="date")

SONGPLAYS_QUARANTINE = TableSpec("songplays_set_aside", PLAY_COLUMNS)
USERS_QUARANTINE = TableSpec("users_set_aside", STAGING_EVENTS.columns)
SONGS_QUARANTINE = TableSpec("songs_set_aside", STAGING_SONGS.columns)
ARTISTS_QUARANTINE = TableSpec("artists_set_aside", STAGING_SONGS.columns)
TIME_QUARANTINE = TableSpec("time_set_aside", STAGING_EVENTS.columns)
BACKFILL_QUARANTINE = TableSpec("backfill_set_aside", dated(STAGING_EVENTS).columns)


def refresh_songplays(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Overwrite the fact table. Ids are assigned from 0 in sort order, so they are deterministic for a given input."""
    sort_columns = [
        *star.PLAY_KEY,
        "song_id",
        "artist_id",
        "level",
        "location",
        "user_agent",
    ]
    matched_df = star.songplays(events, catalog)
    with ExitStack() as cleanup:
        assign_ids = partial(
            with_dense_ids, column="songplay_id", order=sort_columns, cleanup=cleanup
        )
        return _refresh(
            warehouse,
            SONGPLAYS,
            SONGPLAYS_QUARANTINE,
            matched_df,
            ["user_id", "session_id"],
            assign_ids,
        )


def refresh_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    return _refresh(
        warehouse,
        USERS,
        USERS_QUARANTINE,
        events.filter(is_play()),
        ["user_id"],
        star.users,
    )


def refresh_songs(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    return _refresh(
        warehouse, SONGS, SONGS_QUARANTINE, catalog, ["song_id"], star.songs
    )


def refresh_artists(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    return _refresh(
        warehouse, ARTISTS, ARTISTS_QUARANTINE, catalog, ["artist_id"], star.artists
    )


def refresh_time(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    return _refresh(warehouse, TIME, TIME_QUARANTINE, events, ["ts"], star.time)


def backfill_songplays(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Overwrite the fact table with the rows that one incremental insert per load date would have produced."""

    def build_songplays(valid_df: DataFrame) -> DataFrame:
        return simulate_daily_inserts(valid_df, catalog).withColumn(
            "songplay_id", F.monotonically_increasing_id()
        )

    return _refresh(
        warehouse,
        BACKFILLED_SONGPLAYS,
        BACKFILL_QUARANTINE,
        events,
        ["ts", "user_id", "session_id"],
        build_songplays,
    )


def simulate_daily_inserts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the play-song matches that daily runs would insert, without running each day separately.

    A match becomes available on the later of its two load dates, returned as `loaded_on`. Only the matches
    available on a play's earliest such date are kept, because later runs skip plays that already exist.
    """
    plays_df = star.plays(events)
    songs_df = star.select_with_song_key(
        catalog, "song_id", "artist_id", "load_date AS song_date"
    )
    matched_df = skew_join(plays_df, songs_df, star.SONG_KEY).withColumn(
        "loaded_on", F.greatest("load_date", "song_date")
    )
    return (
        with_group_aggregate(
            matched_df,
            star.PLAY_KEY,
            "first_seen",
            F.min("loaded_on"),
            profile=plays_df,
        )
        .filter(F.col("loaded_on") == F.col("first_seen"))
        .select(*PLAY_COLUMNS, "loaded_on")
    )


def _refresh(
    warehouse: Warehouse,
    target_spec: TableSpec,
    quarantine_spec: TableSpec,
    source_df: DataFrame,
    required_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Overwrite the target table with the transformed valid rows, quarantining rows with a null required column."""
    is_valid = all_not_null(*required_columns)
    writes = [
        lambda: warehouse.ensure(target_spec).replace(
            transform(source_df.filter(is_valid))
        ),
        lambda: warehouse.ensure(quarantine_spec).replace(source_df.filter(~is_valid)),
    ]
    target_write, _ = run_concurrently(warehouse.spark, writes)
    return target_write.rows
