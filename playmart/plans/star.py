"""Transforms from staging to the star schema tables.

Each transform optionally takes its table's existing rows as `stored` and returns only new rows, which makes
loads idempotent. Dimensions are insert-only: an existing key is never updated, and a new key staged with
conflicting values produces one row per variant. `playmart.maintenance` merges those duplicates.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import calendar_units
from playmart.functions.pages import is_play
from playmart.operators.guards import (
    drop_null_keys_unless_empty,
    anti_join_existing,
    where_not_in,
)
from playmart.operators.joins import skew_aware_join, skew_join
from playmart.operators.profiles import DataProfile
from playmart.operators.sizes import get_broadcast_threshold, estimate_size_bytes
from playmart.schemas import (
    ARTISTS,
    PLAY_COLUMNS,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
    TableSpec,
)
from playmart.storage.scratch import COMPACT_CODEC, materialize

SONG_KEY = ["song", "artist", "length"]
"""Join key between events and the catalog. The logs have no song id, so all three columns must match exactly."""

PLAY_KEY = ["start_time", "user_id", "session_id"]
"""Natural key of a play in the fact table, regardless of which songs it matched."""


def plays(events: DataFrame) -> DataFrame:
    """Filter events to song plays and rename `ts` to `start_time`."""
    return events.filter(is_play()).withColumnRenamed("ts", "start_time")


def select_with_song_key(catalog: DataFrame, *columns: str) -> DataFrame:
    """Select the catalog's title, artist name and duration aliased to `SONG_KEY`, plus `columns`."""
    return catalog.selectExpr(
        "title AS song", "artist_name AS artist", "duration AS length", *columns
    )


def select_artist_columns(catalog: DataFrame) -> DataFrame:
    """Project catalog rows to the artist dimension schema."""
    return catalog.select(
        "artist_id",
        *(F.col(f"artist_{name}").alias(name) for name in ARTISTS.names[1:]),
    )


def profile_events(events: DataFrame) -> DataProfile:
    """Build a profile shared by the fact, user and time transforms, so large inputs are profiled in a single pass."""
    key_sets = [SONG_KEY, PLAY_KEY, ["user_id"], ["start_time"]]
    return DataProfile(
        events.withColumnRenamed("ts", "start_time"),
        "start_time",
        key_sets,
        joined=is_play(),
    )


def songplays(
    events: DataFrame,
    catalog: DataFrame,
    stored: DataFrame | None = None,
    profile: DataProfile | None = None,
    scratch: ExitStack | None = None,
) -> DataFrame:
    """Join plays to the catalog and return one fact row per match, without `songplay_id`.

    Unmatched plays are dropped and duplicates on either side fan out. Plays whose `PLAY_KEY` exists in
    `stored` are excluded; a play with a null in that key never matches and is treated as new on every run.

    If `scratch` is given and the catalog is too large to broadcast, the plays are materialized until `scratch`
    closes, and only plays of infrequently played songs are shuffled.
    """
    staged_df = plays(events).select(
        *SONG_KEY, *PLAY_KEY, "level", "location", "user_agent"
    )
    profile = profile or profile_events(events)
    songs_df = select_with_song_key(catalog, "song_id", "artist_id")
    if scratch and estimate_size_bytes(songs_df) > get_broadcast_threshold(songs_df):
        materialized_df = materialize(staged_df, scratch, COMPACT_CODEC)
        new_df = (
            materialized_df
            if stored is None
            else anti_join_existing(
                materialized_df, stored, PLAY_KEY, "start_time", profile
            )
        )
        return skew_aware_join(
            new_df, songs_df, SONG_KEY, materialized_df, scratch, profile
        ).select(*PLAY_COLUMNS)
    new_df = (
        staged_df
        if stored is None
        else anti_join_existing(
            staged_df, stored, PLAY_KEY, "start_time", profile, scratch
        )
    )
    return skew_join(new_df, songs_df, SONG_KEY, profile=profile).select(*PLAY_COLUMNS)


def users(
    events: DataFrame,
    stored: DataFrame | None = None,
    profile: DataProfile | None = None,
) -> DataFrame:
    """Build user dimension rows for users who played a song."""
    return _get_new_rows(
        events.filter(is_play()).select(*USERS.names), "user_id", stored, profile
    )


def songs(catalog: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Build song dimension rows from the catalog, including songs that were never played."""
    return _get_new_rows(catalog.select(*SONGS.names), "song_id", stored)


def artists(catalog: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Build artist dimension rows from the catalog."""
    return _get_new_rows(select_artist_columns(catalog), "artist_id", stored)


def time(
    events: DataFrame,
    stored: DataFrame | None = None,
    profile: DataProfile | None = None,
    scratch: ExitStack | None = None,
) -> DataFrame:
    """Build time dimension rows with calendar attributes from the timestamps of all events, not just plays.

    This dimension grows as fast as the fact table, so it uses the same anti join, which reads only the staged dates.
    """
    key = "start_time"
    timestamps_df = events.select(F.col("ts").alias(key)).distinct()
    if stored is not None:
        timestamps_df = anti_join_existing(
            drop_null_keys_unless_empty(timestamps_df, key, stored),
            stored,
            [key],
            key,
            profile,
            scratch,
        )
    return timestamps_df.withColumns(calendar_units(key))


class StagingData:
    """The two staging tables read by a single run, including their `load_date` column."""

    def __init__(self, events: DataFrame, catalog: DataFrame):
        self.events = events
        self.catalog = catalog
        self._profile = profile_events(events)

    def offered_to(
        self,
        spec: TableSpec,
        stored: DataFrame | None = None,
        scratch: ExitStack | None = None,
    ) -> DataFrame:
        """Apply the transform for one of the five star schema tables. See `anti_join_existing` for `scratch`."""
        return {
            SONGPLAYS.name: lambda: songplays(
                self.events, self.catalog, stored, self._profile, scratch
            ),
            USERS.name: lambda: users(self.events, stored, self._profile),
            SONGS.name: lambda: songs(self.catalog, stored),
            ARTISTS.name: lambda: artists(self.catalog, stored),
            TIME.name: lambda: time(self.events, stored, self._profile, scratch),
        }[spec.name]()


def _get_new_rows(
    staged_df: DataFrame,
    key: str,
    stored: DataFrame | None,
    profile: DataProfile | None = None,
) -> DataFrame:
    return (
        staged_df.distinct()
        if stored is None
        else where_not_in(staged_df.distinct(), key, stored, profile or staged_df)
    )
