"""Song embeddings: songs played in similar contexts have high cosine similarity."""

from __future__ import annotations

import math
from contextlib import ExitStack

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.chance import deterministic_uniform
from playmart.graphs.flow import build_skip_gram_pairs
from playmart.operators.frames import symmetrize_pairs
from playmart.operators.ids import with_dense_ids
from playmart.operators.joins import skew_join
from playmart.reports.sessions import SESSION_KEY
from playmart.storage.scratch import ScratchTable, materialize

_LINKS_PER_BLOCK = 50_000
_MAX_LINKS_PER_BLOCK = 16_000_000


def train_song_embeddings(
    songplays: DataFrame, dimensions: int = 16, sweeps: int = 6, seed: int = 0
) -> DataFrame:
    """Return a unit-length `vector` for every played song, so that dot product equals cosine similarity.

    `learned` is true if the song co-occurs with another. Other songs fall back to the normalized mean of the
    artist's learned vectors or, if there are none, to a random vector that carries no similarity signal.
    """
    songs = (
        songplays.filter(F.isnotnull("song_id"))
        .groupBy("song_id")
        .agg(F.min("artist_id").alias("artist_id"))
    )
    song_vectors = materialize(
        songs.join(_learn(songplays, dimensions, sweeps, seed), "song_id", "left")
    )
    vector_sum = F.array(*(F.sum(F.col("vector")[dim]) for dim in range(dimensions)))
    artist_vectors = (
        song_vectors.dropna().groupBy("artist_id").agg(vector_sum.alias("of_artist"))
    )
    random_vector = F.array(
        *(
            deterministic_uniform(seed + dim, "song_id") - 0.5
            for dim in range(dimensions)
        )
    )
    with_fallback = skew_join(
        song_vectors, artist_vectors, ["artist_id"], "left"
    ).withColumn("guess", F.coalesce("of_artist", random_vector))
    vector = F.coalesce("vector", _l2_normalize("guess"))
    return with_fallback.select(
        "song_id", vector.alias("vector"), F.isnotnull("vector").alias("learned")
    )


def _l2_normalize(column: str) -> Column:
    """Scale a vector to unit length. Returns null for a zero vector."""

    def scale(squared_norm: Column) -> Column:
        return F.when(
            squared_norm > 0,
            F.transform(column, lambda x: (x / F.sqrt(squared_norm)).cast("float")),
        )

    return F.aggregate(column, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2), scale)


def _learn(songplays: DataFrame, dimensions: int, sweeps: int, seed: int) -> DataFrame:
    """Factorize the song co-occurrence matrix with implicit ALS.

    Skip-gram training implicitly factorizes it too, but Spark's Word2Vec holds all vectors in one process,
    while ALS keeps them partitioned.
    """
    plays = songplays.filter(F.isnotnull("song_id")).select(
        *SESSION_KEY, "start_time", "song_id"
    )
    songs = plays.select("song_id").distinct()
    with ExitStack() as scratch:
        # Each play produces several pairs, so assign integer IDs first and count each pair in one direction only.
        song_index = with_dense_ids(songs, "id", ["song_id"], scratch)
        pairs = build_skip_gram_pairs(
            skew_join(plays, song_index, ["song_id"]).withColumn("song_id", F.col("id"))
        )
        pair_counts = pairs.filter("src < dst").groupBy("src", "dst").count()
        cooccurrences = scratch.enter_context(
            ScratchTable(pair_counts, size=F.count("*"))
        )
        if not cooccurrences.metrics["size"]:
            return songs.limit(0).withColumn("vector", F.array().cast("array<float>"))
        matrix_entries = symmetrize_pairs(
            cooccurrences.rows.toDF("user", "item", "count"), "user", "item"
        )

        num_blocks = _block_count(
            2 * cooccurrences.metrics["size"],
            matrix_entries.sparkSession.sparkContext.defaultParallelism,
        )
        als = ALS(
            rank=dimensions,
            maxIter=sweeps,
            regParam=0.1,
            implicitPrefs=True,
            alpha=10.0,
            seed=seed,
        )
        model = als.setNumBlocks(num_blocks).fit(
            matrix_entries.withColumn("rating", F.log1p("count"))
        )
        return materialize(
            model.userFactors.join(song_index, "id").select(
                "song_id", _l2_normalize("features").alias("vector")
            )
        )


def _block_count(links: int, num_cores: int) -> int:
    """Return the number of ALS blocks.

    Each iteration shuffles a vector to every block that references it, so the block count exceeds the core count
    only when needed to fit in memory.
    """
    return max(
        min(num_cores, 1 + links // _LINKS_PER_BLOCK),
        math.ceil(links / _MAX_LINKS_PER_BLOCK),
    )
