"""Test data builders. All names, locations and malformed records are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.functions.clock import DAY, HOUR, MINUTE, start_of_day_millis
from playmart.schemas import TableSpec
from playmart.sources.datasets import Dataset
from playmart.sources.records import from_log_lines
from tests.plain_python import calendar_units

FIRST_DAY = date(2020, 12, 26)
NOON = start_of_day_millis(FIRST_DAY) + 12 * HOUR

EVENTS = schemas.dated(schemas.STAGING_EVENTS)
CATALOG = schemas.dated(schemas.STAGING_SONGS)


def _camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.title() for word in rest)


LOG_FIELDS = [_camel_case(name) for name in schemas.STAGING_EVENTS.names]
LOG_PATHS = [f"$.{field}" for field in LOG_FIELDS]

_ARROW_TYPES = {
    "string": "string",
    "int": "int32",
    "bigint": "int64",
    "double": "float64",
    "date": "date32",
}


def make_event(**values) -> dict:
    """Build an event row that defaults to a play of the song from `make_catalog_entry`."""
    defaults = {
        "page": "NextSong",
        "song": "Tide",
        "artist": "Ola",
        "length": 200.0,
        "ts": NOON,
        "user_id": 1,
    }
    return (
        defaults
        | {
            "session_id": "1",
            "level": "free",
            "first_name": "Ann",
            "load_date": FIRST_DAY,
        }
        | values
    )


def make_catalog_entry(**values) -> dict:
    defaults = {
        "title": "Tide",
        "artist_name": "Ola",
        "duration": 200.0,
        "song_id": "S1",
        "artist_id": "A1",
    }
    return defaults | {"year": 1999, "load_date": FIRST_DAY} | values


def make_songplay(**values) -> dict:
    defaults = {
        "songplay_id": 0,
        "start_time": NOON,
        "user_id": 1,
        "session_id": "1",
        "song_id": "S1",
    }
    return defaults | {"artist_id": "A1", "level": "free"} | values


def make_sessions(
    *playlists: list[str | None], num_users: int | None = None
) -> list[dict]:
    """Build songplay rows with one session per playlist. Each has its own user unless limited by `num_users`."""
    plays = [
        (session_id, position, song)
        for session_id, songs in enumerate(playlists)
        for position, song in enumerate(songs)
    ]
    return [
        make_songplay(
            songplay_id=songplay_id,
            user_id=session_id % num_users if num_users else session_id,
            session_id=str(session_id),
            start_time=NOON + 4 * MINUTE * position,
            song_id=song,
        )
        for songplay_id, (session_id, position, song) in enumerate(plays)
    ]


def make_genre_playlists(genres: int, count: int, seed: int) -> list[list[str | None]]:
    """Sample short playlists, each from one genre's 20 songs (IDs like "2-17"), a shared hit song and a null."""
    rng = random.Random(seed)
    return [
        rng.sample(
            [f"{i % genres}-{song}" for song in rng.sample(range(20), 6)]
            + ["hit", None],
            7,
        )
        for i in range(count)
    ]


def make_log_line(**values) -> str:
    return json.dumps(
        {
            _camel_case(name): value
            for name, value in make_event(**values).items()
            if name != "load_date"
        }
    )


def make_song_file(**values) -> str:
    return json.dumps(
        {
            name: value
            for name, value in make_catalog_entry(**values).items()
            if name != "load_date"
        },
        indent=1,
    )


def make_arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}),
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of `spec`, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(spec, rows))


def records(spark: SparkSession, *deliveries: list[str]) -> DataFrame:
    """Create a DataFrame of raw records. Record and delivery IDs both start at 0."""
    lines = [
        (delivery_id, text)
        for delivery_id, delivery in enumerate(deliveries)
        for text in delivery
    ]
    rows = [
        {
            "line_id": line_id,
            "delivery_id": delivery_id,
            "file_path": f"d{delivery_id}/file.json",
            "line_text": text,
        }
        for line_id, (delivery_id, text) in enumerate(lines)
    ]
    return from_log_lines(make_df(spark, schemas.LOG_LINES, rows))


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a folder of Parquet files for `Dataset`. Omitted tables are empty, except `log_paths`."""
    tables.setdefault(
        "log_paths",
        [{"ordinal": i, "json_path": path} for i, path in enumerate(LOG_PATHS, 1)][
            ::-1
        ],
    )
    folder.mkdir(exist_ok=True)
    for spec in (
        schemas.LOG_LINES,
        schemas.LOG_PATHS,
        schemas.SONG_FILES,
        EVENTS,
        CATALOG,
        *schemas.STAR_TABLES,
    ):
        name = Dataset.input_name(spec)
        pq.write_table(
            make_arrow_table(spec, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate low-cardinality rows for every table, with many ties and duplicates, skewed toward each first value."""
    rng = random.Random(seed)

    def sample_value(values: list, null_rate: float = 0.06):
        if rng.random() < null_rate:
            return None
        return values[0] if rng.random() < 0.34 else rng.choice(values)

    days = [
        FIRST_DAY + timedelta(days)
        for days in (0, 1, 2, 3, 5, 6, 7, 8, 9, 13, 16, 30, 31, 38, 47, 52)
    ]
    offsets = [
        0,
        1,
        999,
        MINUTE,
        100_000,
        30 * MINUTE,
        30 * MINUTE + 1,
        HOUR - 1,
        HOUR,
        HOUR + 1,
        6 * HOUR,
        DAY - 1,
    ]
    outlier_timestamps = [0, -500, -1500, -DAY, start_of_day_millis(date(2031, 1, 1))]
    titles = [
        "Tide",
        "tide ",
        "Tyde",
        "Tïde",
        "Tides!",
        "",
        "a",
        "～",
        "😀",
        "Long Way Home",
        "Lng Way Hom",
        "12:3",
    ]
    names = ["Ola", "OLA ", "Élan", "élan", "", " ", "4:Him", "～", "😀"]
    lengths = [200.0, 201.0, 199.5, 0.5, 1.0, 0.0, -0.0, 7200.9, 86400.0, 86400.5]
    song_ids = ["S1", "", "～", "😀", *(f"S{i}" for i in range(2, 30))]
    artist_ids = ["A1", "", "～", "😀", *(f"A{i}" for i in range(2, 26))]
    user_ids = [1, 0, -7, 2**40, *range(2, 12)]
    levels = ["free", "paid", "paid", "Paid", ""]
    locations = ["Aby, N", "aby, n", ""]
    user_agents = ['"app"', "", "web\t2"]
    latitudes = [-0.1, 0.0, 4.99, 5.0, 90.0, -90.0, 90.5]
    longitudes = [180.0, -180.0, -5.0, 12.5, 200.0]
    pages = ["NextSong"] * 5 + ["Home", "Upgrade", "UpgradeDone", "Error", "nextsong"]

    def random_timestamp(day: date):
        return (
            sample_value(outlier_timestamps, 0.3)
            if rng.random() < 0.08
            else start_of_day_millis(day) + rng.choice(offsets)
        )

    def random_user() -> dict:
        choices = {
            "first_name": names,
            "last_name": names[:2],
            "gender": ["F", "M"],
            "level": levels,
        }
        return {column: sample_value(values) for column, values in choices.items()}

    def random_event() -> dict:
        day = rng.choice(days)
        return random_user() | {
            "artist": sample_value(names),
            "song": sample_value(titles),
            "length": sample_value(lengths),
            "page": sample_value(pages),
            "item_in_session": sample_value([0, 1, 2]),
            "location": sample_value(locations),
            "session_id": sample_value(["1", "2", ""]),
            "status": sample_value(["200", "404", "500", "", " 404"]),
            "ts": random_timestamp(day),
            "user_agent": sample_value(user_agents),
            "user_id": sample_value(user_ids),
            "load_date": day + timedelta(sample_value([0, 0, 0, 1, 3, 4, 20, -1], 0)),
        }

    def random_catalog_entry() -> dict:
        return {
            "artist_id": sample_value(artist_ids),
            "artist_latitude": sample_value(latitudes, 0.2),
            "artist_longitude": sample_value(longitudes, 0.2),
            "artist_location": sample_value(locations),
            "artist_name": sample_value(names),
            "song_id": sample_value(song_ids),
            "title": sample_value(titles[::2] + titles[9:10]),
            "duration": sample_value(lengths),
            "year": sample_value([0, 1999, 2000, -5]),
            "load_date": rng.choice(days),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        duplicates = rng.choices(rows, k=len(rows) // 5)
        return rows + [
            row | {"load_date": row["load_date"] + timedelta(rng.choice([0, 2, 25]))}
            for row in duplicates
        ]

    def deduplicate(rows) -> list[dict]:
        return list({tuple(row.values()): row for row in rows}.values())

    events = add_duplicates([random_event() for _ in range(1500)])
    catalog = add_duplicates([random_catalog_entry() for _ in range(60)])
    valid_events = [
        row
        for row in events[:500]
        if row["user_id"] is not None and row["session_id"] is not None
    ]
    songplays = [
        dict(
            row,
            songplay_id=3 * i - 5,
            start_time=row["ts"],
            song_id=sample_value(song_ids),
            artist_id=sample_value(artist_ids),
        )
        for i, row in enumerate(valid_events + valid_events[:80])
    ]
    timestamps = [row["ts"] for row in valid_events[:150] if row["ts"] is not None]
    songs, artists = ([random_catalog_entry() for _ in range(30)] for _ in range(2))

    malformed = [
        '{"song": "Tide"',
        "not json",
        "[1]",
        '{"ts": 1.5}',
        json.dumps({"song": "é" * 129}),
        '{"year": "x"}',
    ]
    lines = [
        (i % 3, make_log_line(**row | {"user_id": 1 + i % 4, "session_id": i}))
        for i, row in enumerate(events[:90])
    ]
    lines += [(0, " "), (1, '{"extra": {"ts": "x"}, "TS": 1, "ts": 5}'), (4, "")] + [
        (2, text) for text in malformed
    ]
    files = [
        (i % 2, make_song_file(**row | {"song_id": f"S{i}", "artist_id": i}))
        for i, row in enumerate(catalog)
    ]
    files += [(0, make_song_file(title="😀" * 65, artist_name="é" * 128)), (0, "")] + [
        (0, text) for text in malformed
    ]
    files += [(1, "{")] * 250
    return {
        "log_lines": _make_raw_rows(schemas.LOG_LINES, lines),
        "song_files": _make_raw_rows(schemas.SONG_FILES, files),
        "staging_events": events,
        "staging_songs": catalog,
        "dw_songplays": songplays,
        "dw_users": deduplicate(
            random_user() | {"user_id": sample_value([*user_ids[:7], 99], 0)}
            for _ in range(20)
        ),
        "dw_songs": deduplicate(
            {name: row[name] for name in schemas.SONGS.names}
            for row in songs
            if row["song_id"]
        ),
        "dw_artists": deduplicate(
            {
                name: row.get(f"artist_{name}", row["artist_id"])
                for name in schemas.ARTISTS.names
            }
            for row in artists
            if row["artist_id"]
        ),
        "dw_time": [
            dict(zip(schemas.TIME.names, calendar_units(ts), strict=True))
            for ts in timestamps
        ],
    }


def _make_raw_rows(spec: TableSpec, texts: list[tuple[int, str]]) -> list[dict]:
    rows = (
        (i, delivery_id, f"d{delivery_id}/{i % 7}.json", text)
        for i, (delivery_id, text) in enumerate(texts)
    )
    return [dict(zip(spec.names, row, strict=True)) for row in rows]
