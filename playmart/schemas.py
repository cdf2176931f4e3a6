"""Explicit schemas for the raw inputs, staging tables and star schema tables. Schemas are never inferred."""

from __future__ import annotations

from dataclasses import dataclass, replace

MAX_TEXT_BYTES = 256
"""Width of every text column, in UTF-8 bytes."""


@dataclass(frozen=True)
class TableSpec:
    """Name, typed columns and constraints of a table.

    A null in a `required` column fails the write. The `primary_key` is recorded but not enforced.
    `partition_by` names a date or integer partition column, with one directory per value.
    Each file is sorted by `sort_by` to enable data skipping for filters on that column.
    """

    name: str
    columns: dict[str, str]
    primary_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partition_by: str | None = None
    sort_by: str | None = None

    @property
    def names(self) -> list[str]:
        return list(self.columns)

    @property
    def text_columns(self) -> list[str]:
        return [
            name for name, data_type in self.columns.items() if data_type == "string"
        ]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def plus(self, **columns: str) -> TableSpec:
        """Return a copy of this spec with the given columns appended."""
        return replace(self, columns=self.columns | columns)


def define_table(name: str, columns: str, **options) -> TableSpec:
    """Declare a table from a column list such as "user_id bigint, level string"."""
    return TableSpec(
        name, dict(column.split() for column in columns.split(",")), **options
    )


LOG_LINES = define_table(
    "log_lines",
    "line_id bigint, delivery_id bigint, file_path string, line_text string",
)
LOG_PATHS = define_table("log_paths", "ordinal bigint, json_path string")
SONG_FILES = define_table(
    "song_files",
    "file_id bigint, delivery_id bigint, file_path string, file_text string",
)

# Staging table schemas. Column order matters, since the log JSON paths map to columns by position.
STAGING_EVENTS = define_table(
    "staging_events",
    """artist string, auth string, first_name string, gender string, item_in_session int,
    last_name string, length double, level string, location string, method string, page string,
    registration string, session_id string, song string, status string, ts bigint,
    user_agent string, user_id bigint""",
)
STAGING_SONGS = define_table(
    "staging_songs",
    """num_songs int, artist_id string, artist_latitude double, artist_longitude double,
    artist_location string, artist_name string, song_id string, title string, duration double, year int""",
)

# Column names and order of the fact table and its four dimensions.
SONGPLAYS = define_table(
    "songplays",
    """songplay_id bigint, start_time bigint, user_id bigint, level string, song_id string,
    artist_id string, session_id string, location string, user_agent string""",
    primary_key=("songplay_id",),
    required=("songplay_id", "user_id", "session_id"),
    sort_by="start_time",
)
USERS = define_table(
    "users",
    "user_id bigint, first_name string, last_name string, gender string, level string",
    primary_key=("user_id",),
    required=("user_id",),
)
SONGS = define_table(
    "songs",
    "song_id string, title string, artist_id string, year int, duration double",
    primary_key=("song_id",),
    required=("song_id",),
)
ARTISTS = define_table(
    "artists",
    "artist_id string, name string, location string, latitude double, longitude double",
    primary_key=("artist_id",),
    required=("artist_id",),
)
TIME = define_table(
    "time",
    "start_time bigint, hour int, day int, week int, month int, year int, weekday int",
    primary_key=("start_time",),
    required=("start_time",),
    sort_by="start_time",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
DIMENSION_TABLES = (USERS, SONGS, ARTISTS, TIME)
STAR_TABLES = (SONGPLAYS, *DIMENSION_TABLES)
"""The star schema tables, in load order."""
WAREHOUSE_TABLES = STAGING_TABLES + STAR_TABLES

PLAY_COLUMNS = {
    name: data_type
    for name, data_type in SONGPLAYS.columns.items()
    if name != "songplay_id"
}
"""The fact table's columns, excluding the surrogate key."""

PENDING_PLAYS = replace(STAGING_EVENTS, name="waiting_plays").plus(load_date="date")
"""Older staged plays with no catalog match, retained for incremental runs that read only recent staging data."""


def dated(staging: TableSpec) -> TableSpec:
    """Return the staging spec with the `load_date` column, where the loader records the date each row was staged."""
    return staging.plus(load_date="date")
