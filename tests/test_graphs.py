"""Test graph algorithms against reference solutions and on edge-case topologies."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.catalog import plain_sql
from playmart.graphs import jobs
from playmart.graphs.cooccurrence import find_similar_songs
from playmart.graphs.scenes import detect_song_communities
from playmart.operators.graph import connected_components, hop_counts
from playmart.schemas import SONGPLAYS
from playmart.sources.datasets import Dataset
from tests.samples import make_df, make_genre_playlists, make_sessions
from tests.support import assert_same_rows, query

TRANSITIONS_SQL = """
    SELECT min(song_id), lead(min(song_id)) OVER (PARTITION BY user_id, session_id ORDER BY start_time)
    FROM dw_songplays WHERE start_time IS NOT NULL AND song_id IS NOT NULL GROUP BY user_id, session_id, start_time
"""


def test_flow_rank_matches_exact_pagerank(spark, any_tables):
    transitions = query(any_tables, TRANSITIONS_SQL)
    index = {
        song: position
        for position, song in enumerate({song for song, _ in transitions})
    }
    counts = np.zeros((len(index), len(index)))
    for song, next_song in transitions:
        if next_song not in (song, None):
            counts[index[next_song], index[song]] += 1
    ranks = np.linalg.solve(
        np.eye(len(index)) - 0.85 * counts / counts.sum(axis=0).clip(1),
        np.ones(len(index)),
    )

    scores = dict(jobs.song_flow_rank(spark, any_tables).collect())
    assert scores.keys() == index.keys()
    assert (
        sum(abs(scores[song] - ranks[index[song]] / ranks.sum()) for song in index)
        <= 1e-9
    )


def test_connected_components_on_long_chain_star_and_isolated_node(spark):
    nodes_df = spark.range(401)
    edges_df = nodes_df.filter("id NOT IN (0, 300, 400)").selectExpr(
        "id AS src", "if(id < 300, id - 1, 300) AS dst"
    )
    members = defaultdict(set)
    for node, component in (
        connected_components(nodes_df, edges_df).select("id", "component").collect()
    ):
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(range(300)),
        set(range(300, 400)),
        {400},
    ]


def test_hop_counts_use_shortest_directed_paths(spark):
    edges = [(node, node + 1) for node in range(12)] + [
        (12, 0),
        (1, 4),
        (20, 0),
        (21, 22),
        (22, 23),
        (23, 21),
    ]
    hops_df = hop_counts(
        spark.range(1), spark.createDataFrame(edges, "src bigint, dst bigint")
    )
    assert_same_rows(hops_df, [(node, node - 2 * (node >= 4)) for node in range(13)])


@pytest.mark.parametrize("folder", ["tables", "awkward_tables"])
def test_similar_songs_match_sql_when_sessions_exceed_size_threshold(
    spark, folder, request
):
    folder = request.getfixturevalue(folder)
    similar_df = find_similar_songs(Dataset(spark, folder).songplays, giant_songs=5)
    assert_same_rows(similar_df, query(folder, plain_sql(jobs.similar_songs)))


def test_each_played_song_has_one_community_labeled_by_most_played_song(
    spark, any_tables
):
    rows = jobs.song_communities(spark, any_tables).collect()
    play_counts = query(
        any_tables,
        "SELECT song_id, count(*) FROM dw_songplays WHERE song_id IS NOT NULL GROUP BY 1",
    )
    assert_same_rows([(row.song_id, row.plays) for row in rows], play_counts)
    for community_id in {row.community_id for row in rows}:
        members = [row for row in rows if row.community_id == community_id]
        assert {row.community_size for row in members} == {len(members)}
        assert (
            min(members, key=lambda row: (-row.plays, row.song_id)).song_id
            == community_id
        )


def test_communities_recover_genres_despite_hub_song_and_session_with_all_songs(spark):
    playlists = make_genre_playlists(genres=4, count=200, seed=0)
    all_songs = sorted({song for songs in playlists for song in songs} - {None})
    rows = detect_song_communities(
        make_df(spark, SONGPLAYS, make_sessions(*playlists, all_songs, ["lone"]))
    ).collect()
    genre_communities = {
        (row.song_id.partition("-")[0], row.community_id)
        for row in rows
        if row.song_id != "hit"
    }
    assert (
        len(genre_communities)
        == len({community_id for _, community_id in genre_communities})
        == 5
    )


def test_disconnected_cliques_form_separate_communities(spark):
    cliques = [[f"{clique}-{song}" for song in range(5)] for clique in range(40)]
    rows = detect_song_communities(
        make_df(spark, SONGPLAYS, make_sessions(*cliques * 3))
    ).collect()
    assert {(row.community_id, row.community_size) for row in rows} == {
        (songs[0], 5) for songs in cliques
    }


def test_communities_predict_cooccurrence_in_held_out_sessions(spark, large_tables):
    plays_df = Dataset(spark, large_tables).songplays
    is_held_out = F.pmod(F.xxhash64("user_id", "session_id"), F.lit(5)) == 0
    community_by_song = dict(
        detect_song_communities(plays_df.filter(~is_held_out))
        .select("song_id", "community_id")
        .collect()
    )
    edge_weights = Counter()
    for *_, songs in (
        plays_df.filter(is_held_out)
        .groupBy("user_id", "session_id")
        .agg(F.collect_set("song_id"))
        .collect()
    ):
        labels = [
            community_by_song[song] for song in songs if song in community_by_song
        ]
        for pair in permutations(labels, 2):
            edge_weights[pair] += 1 / (len(labels) - 1)
    volumes = Counter()
    for (src, _), weight in edge_weights.items():
        volumes[src] += weight / edge_weights.total()
    modularity = sum(
        edge_weights[label, label] / edge_weights.total() - volume**2
        for label, volume in volumes.items()
    )
    assert modularity > 0.3
