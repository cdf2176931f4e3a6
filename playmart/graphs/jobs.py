"""Built-in graph jobs. See `playmart.plans.jobs` for a description of `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.graphs import artists, cooccurrence, flow, scenes
from playmart.sources.datasets import Dataset


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar songs for each song, by Jaccard similarity of their sessions."""
    return cooccurrence.find_similar_songs(Dataset(spark, data_dir).songplays)


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs by PageRank over the song transition graph."""
    return flow.compute_song_page_rank(Dataset(spark, data_dir).songplays)


def song_hops_from_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum hop count from the most played song to each song, or null if unreachable."""
    return flow.count_hops_from_top_song(Dataset(spark, data_dir).songplays)


def song_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-occurring songs as a proxy for genres, which the catalog lacks."""
    return scenes.detect_song_communities(Dataset(spark, data_dir).songplays)


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids connected by shared names to find potential duplicate artists."""
    dataset = Dataset(spark, data_dir)
    return artists.group_artists_by_name(dataset.catalog, dataset.artists)
