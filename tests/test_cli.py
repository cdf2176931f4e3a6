"""End-to-end CLI tests, from JSON ingestion to query results. The malformed record is synthetic."""

from __future__ import annotations

import gzip
import json

import pytest

from playmart.cli import main
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, USERS
from tests.samples import LOG_PATHS, make_log_line, make_song_file
from tests.support import assert_same_rows


@pytest.fixture
def load(warehouse, tmp_path) -> list[str]:
    """Write nested input folders and return the CLI arguments to load them. Delivery 3 has a malformed line."""
    contents = {
        "paths.json": json.dumps({"jsonpaths": LOG_PATHS}),
        "logs/2021/01/d1/events.json": f"{make_log_line(ts=1)}\r\n\r\n{make_log_line(ts=2, level='paid')}",
        "logs/2021/02/d2/events.json.gz": make_log_line(ts=3, user_id="2", song="Ebb")
        + "\n",
        "logs/2021/02/d3/first.json": make_log_line(ts=4),
        "logs/2021/02/d3/second.json": '{"ts": ',
        "songs/A/B/tide.json": make_song_file(),
        "songs/C/ebb tide.json": make_song_file(title="Ebb", song_id="S2"),
        "songs/C/empty.json": "",
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    source_args = [
        f"--logs={tmp_path}/logs",
        f"--log-paths={tmp_path}/paths.json",
        f"--songs={tmp_path}/songs",
    ]
    return ["load", warehouse.location, *source_args, r"--delivery-pattern=/d(\d+)/"]


def test_load_maintain_and_query(spark, warehouse, load, tmp_path, capsys):
    assert main(["reset", warehouse.location]) == 0
    assert main(load) == 3
    assert (
        "staging_events  ok       3 rows, 1 deliveries refused"
        in capsys.readouterr().out
    )
    (tmp_path / "load.args").write_text("\n".join(load))
    assert main([f"@{tmp_path}/load.args", "--resume", "--since=2021-01-01"]) == 0
    assert warehouse.table(STAGING_EVENTS).read().count() == 3
    plays_df = (
        warehouse.table(SONGPLAYS).read().select("start_time", "user_id", "song_id")
    )
    assert_same_rows(plays_df, [(1, 1, "S1"), (2, 1, "S1"), (3, 2, "S2")])

    assert (
        main(
            [
                "run",
                "upsert_users",
                warehouse.location,
                "--location",
                warehouse.location,
            ]
        )
        == 0
    )
    assert_same_rows(
        warehouse.table(USERS).read().select("user_id", "level"),
        [(1, "paid"), (2, "free")],
    )

    assert (
        main(["run", "top_songs", warehouse.location, "--output", f"{tmp_path}/chart"])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/chart").select("title", "plays"),
        [("Tide", 2), ("Ebb", 1)],
    )

    capsys.readouterr()
    assert (
        main(
            [
                "sql",
                warehouse.location,
                "SELECT DISTINCT year FROM songplays JOIN time USING (start_time)",
            ]
        )
        == 0
    )
    assert "|1970|" in capsys.readouterr().out

    errors_sql = "SELECT reason, (SELECT count(load_date) FROM staging_events) AS n FROM load_errors"
    assert main(["sql", warehouse.location, errors_sql]) == 0
    assert "|json  |3  |" in capsys.readouterr().out

    assert main(["publish", warehouse.location, "--database", "outside"]) == 0
    assert spark.table("outside.songplays").count() == 3

    (tmp_path / "warehouse/users/data/write=earlier").mkdir()
    assert main(["unused", warehouse.location]) == 0
    assert capsys.readouterr().out.splitlines() == [
        f"{warehouse.location}/users/data/write=earlier"
    ]


def test_failures_return_nonzero_exit_code(warehouse, load, tmp_path, capsys):
    assert main(["sql", warehouse.location, "SELECT 1"]) == 1
    assert main([*load, "--strict"]) == 1

    (tmp_path / "logs/guest.json").write_text(make_log_line(user_id=""))
    assert main(load) == 1
    assert (
        "songplays       failed   4 rows, 1 without user_id" in capsys.readouterr().out
    )


def test_lists_jobs_and_rejects_unsupported_options(capsys):
    assert main(["jobs"]) == 0
    assert (
        "top_songs                   The 100 most played songs"
        in capsys.readouterr().out
    )
    with pytest.raises(SystemExit, match="top_songs takes no --cutoff"):
        main(["run", "top_songs", "anywhere", "--cutoff", "2021-01-01"])
