"""Find pairs of users with similar song sets, using MinHash LSH followed by exact verification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import skew_join
from playmart.operators.pairs import generate_bucket_pairs
from playmart.storage.scratch import ScratchTable, materialize

SIMILARITY_THRESHOLD = 0.5
MIN_SONGS = 10

# Each band hashes songs into bins and takes the minimum hash per bin. Two users at the threshold match on all
# four bins with a probability of about 5%, giving a false negative rate of 1-2% across all bands.
_BINS = 4
_BANDS = 96
_SONGS_PER_SHARD = 2000


def find_similar_listeners(
    songplays: DataFrame, max_bucket_size: int = 64
) -> DataFrame:
    """Find pairs of users with at least ten songs each and a Jaccard similarity of at least 0.5.

    Every returned pair is verified exactly, but a few may be missed. Users share a bucket only if they match on
    four different songs, so one popular song cannot cause a collision by itself. Buckets that still exceed
    `max_bucket_size` users are split by prefix filtering on rarer songs, which loses no qualifying pair.
    """
    plays = songplays.filter(F.isnotnull("song_id"))
    distinct_plays = plays.select("user_id", "song_id").distinct()
    song_counts = (
        distinct_plays.groupBy("user_id")
        .agg(F.count("*").alias("songs"))
        .filter(F.col("songs") >= MIN_SONGS)
    )
    user_songs = materialize(
        skew_join(distinct_plays, song_counts, ["user_id"], profile=plays)
    )

    is_oversized = F.col("users") > max_bucket_size
    with ScratchTable(_assign_lsh_buckets(user_songs)) as members:
        members.replace(
            _filter_shared_buckets(members.rows), in_crowds=F.count_if(is_oversized)
        )
        buckets = members.rows.filter(~is_oversized)
        if members.metrics["in_crowds"]:
            buckets = buckets.unionByName(
                _apply_prefix_filter(members.rows.filter(is_oversized), user_songs)
            )
        candidates = materialize(_generate_candidate_pairs(buckets))

    user_a_songs = skew_join(
        user_songs.selectExpr("user_id AS user_a", "song_id"), candidates, ["user_a"]
    )
    return (
        user_a_songs.join(
            user_songs.selectExpr("user_id AS user_b", "song_id"),
            ["user_b", "song_id"],
            "left_semi",
        )
        .groupBy("user_a", "user_b", "both_sizes")
        .agg(F.count("*").alias("shared_songs"))
        .withColumn(
            "similarity",
            F.col("shared_songs") / (F.col("both_sizes") - F.col("shared_songs")),
        )
        .filter(F.col("similarity") >= SIMILARITY_THRESHOLD)
        .drop("both_sizes")
    )


def _assign_lsh_buckets(user_songs: DataFrame) -> DataFrame:
    """Assign one bucket per user and band. Songs are co-located by user first, so only minimum hashes are shuffled."""
    shard = F.pmod(F.xxhash64("song_id"), F.ceil(F.col("songs") / _SONGS_PER_SHARD))

    def min_hash_in_bin(bin_index: int) -> Column:
        # Use 0 for an empty bin, since xxhash64 skips nulls.
        return F.coalesce(
            F.min(F.when(F.pmod("hash", F.lit(_BINS)) == bin_index, F.col("hash"))),
            F.lit(0),
        )

    return (
        user_songs.repartition("user_id", shard)
        .select("user_id", "songs", F.xxhash64("song_id").alias("song"))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(_BANDS))))
        .withColumn("hash", F.xxhash64("band", "song"))
        .groupBy("user_id", "songs", "band")
        .agg(F.xxhash64("band", *map(min_hash_in_bin, range(_BINS))).alias("bucket"))
        .drop("band")
    )


def _filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets with more than one user, adding the bucket size as `users`.

    Users with identical song sets collide in every band, so buckets with the same members are deduplicated.
    """
    distinct_buckets = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("users"),
            F.bit_xor(F.xxhash64("user_id")).alias("fingerprint"),
        )
        .filter(F.col("users") > 1)
        .groupBy("users", "fingerprint")
        .agg(F.min("bucket").alias("bucket"))
    )
    return skew_join(members, distinct_buckets.select("bucket", "users"), ["bucket"])


def _apply_prefix_filter(members: DataFrame, user_songs: DataFrame) -> DataFrame:
    """Split buckets by prefix filtering: two similar users must share a song in the rarer half of both song sets.

    Songs are tiered by the log2 of their listener count, so the prefix is found without sorting a user's songs.
    """
    song_tiers = user_songs.groupBy("song_id").agg(
        F.floor(F.log2(F.count("*"))).alias("tier")
    )
    member_songs = skew_join(
        user_songs, members.select("user_id").distinct(), ["user_id"], "left_semi"
    )
    tiered_songs = materialize(
        skew_join(member_songs, song_tiers, ["song_id"], profile=user_songs)
    )
    rarer_song_count = F.sum("count").over(
        Window.partitionBy("user_id").orderBy("tier")
    ) - F.col("count")
    prefix_tiers = (
        tiered_songs.groupBy("user_id", "songs", "tier")
        .count()
        .withColumn("rarer", rarer_song_count)
        .filter(F.col("rarer") <= F.col("songs") * (1 - SIMILARITY_THRESHOLD))
    )
    prefix_songs = skew_join(
        tiered_songs, prefix_tiers, ["user_id", "tier"], "left_semi"
    ).select("user_id", "song_id")
    bucket_songs = skew_join(prefix_songs, members, ["user_id"], profile=tiered_songs)
    sub_buckets = bucket_songs.select(
        "user_id", "songs", F.xxhash64("bucket", "song_id").alias("bucket")
    )
    return _filter_shared_buckets(materialize(sub_buckets))


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    pairs = generate_bucket_pairs(
        members.withColumn("user", F.struct("user_id", "songs")),
        ["bucket"],
        "user",
        "users",
    )
    return (
        pairs.filter(
            F.least("a.songs", "b.songs")
            >= SIMILARITY_THRESHOLD * F.greatest("a.songs", "b.songs")
        )
        .selectExpr(
            "a.user_id AS user_a",
            "b.user_id AS user_b",
            "a.songs + b.songs AS both_sizes",
        )
        .distinct()
    )
