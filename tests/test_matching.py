"""Test fuzzy matching of unmatched plays to the song catalog against a brute-force reference."""

from __future__ import annotations

from collections import Counter, defaultdict

from playmart.quality import jobs
from playmart.quality.matching import fuzzy_match_songs
from tests.plain_python import edit_distance
from tests.samples import CATALOG, EVENTS, make_event, make_df, make_catalog_entry
from tests.support import assert_same_rows, query


def normalize_text(text: str) -> str:
    return text.strip(" ").lower()


def test_recover_unmatched_plays_matches_brute_force(spark, any_tables):
    play_counts = Counter(
        query(
            any_tables,
            "SELECT song, artist, length FROM staging_events WHERE page = 'NextSong'",
        )
    )
    catalog = query(
        any_tables, "SELECT title, artist_name, duration, song_id FROM staging_songs"
    )
    songs_by_artist = defaultdict(list)
    for title, artist, duration, song_id in (
        song for song in catalog if None not in song
    ):
        songs_by_artist[normalize_text(artist)].append(
            (normalize_text(title), duration, song_id)
        )

    expected = []
    for song, artist, length in (
        key
        for key in play_counts.keys() - {song[:3] for song in catalog}
        if None not in key
    ):
        candidates = [
            (
                edit_distance(normalize_text(song), title),
                abs(length - duration),
                song_id,
            )
            for title, duration, song_id in songs_by_artist[normalize_text(artist)]
            if abs(length - duration) <= 1.0
        ]
        if candidates and min(candidates)[0] <= 2:
            edits, length_gap, song_id = min(candidates)
            expected.append(
                (
                    song,
                    artist,
                    length,
                    song_id,
                    edits,
                    length_gap,
                    play_counts[song, artist, length],
                )
            )
    assert_same_rows(jobs.recover_unmatched_plays(spark, any_tables), expected)


def test_edit_distance_uses_code_points_and_takes_priority_over_duration(spark):
    # The misspelled titles are synthetic.
    events = [
        make_event(song=" TI😀E"),
        make_event(song="Tixxxe"),
        make_event(length=201.01),
    ]
    catalog = [
        make_catalog_entry(),
        make_catalog_entry(title="Ti😀e", duration=199.0, song_id="S9"),
    ]
    matches_df = fuzzy_match_songs(
        make_df(spark, EVENTS, events), make_df(spark, CATALOG, catalog)
    )
    assert_same_rows(
        matches_df.select("song", "song_id", "edits", "length_gap"),
        [(" TI😀E", "S9", 0, 1.0)],
    )


def test_many_titles_with_shared_prefix_match_brute_force(spark, at_scale):
    titles = [f"Track {i}" for i in range(100, 1000)]
    played_titles = [
        "track 123",
        "Track 12",
        "Trak 99x",
        "rack 5555",
        "Track 7xx",
        "Track xxx",
        "Tack 7",
        "Track 4",
    ]
    catalog_df = make_df(
        spark,
        CATALOG,
        [make_catalog_entry(title=title, song_id=title) for title in titles],
    )
    matches_df = fuzzy_match_songs(
        make_df(spark, EVENTS, [make_event(song=song) for song in played_titles]),
        catalog_df,
    )
    best_matches = [
        (
            song,
            *min(
                (edit_distance(normalize_text(song), normalize_text(title)), title)
                for title in titles
            ),
        )
        for song in played_titles
    ]
    assert_same_rows(
        matches_df.select("song", "edits", "song_id"),
        [match for match in best_matches if match[1] <= 2],
    )
