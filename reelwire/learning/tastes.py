"""Audience segmentation by clustering users on the genres they rate."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelwire.functions.arrays import literal_array
from reelwire.operators.frames import fits_in_tasks, estimate_num_partitions
from reelwire.operators.skew import HotKeys, lookup_join
from reelwire.ratings.genres import get_known_genre_flags
from reelwire.schemas import DOUBLE
from reelwire.scratch import materialize_with_count, materialize_with_metrics

NUM_CLUSTERS = 8
# K-means converges once no centroid moves farther than this. Each profile's shares sum to 1.
TOLERANCE = 0.005
FLAGS_PER_WORD = 63


def _pack_flags(flags: Sequence[Column]) -> tuple[list[Column], list[Column]]:
    """Return the flags packed into bitmasks, and expressions that unpack each flag as 0 or 1."""
    bitmasks, bits = [], []
    for start in range(0, len(flags), FLAGS_PER_WORD):
        name, chunk = f"flags_{start}", flags[start : start + FLAGS_PER_WORD]
        bit_values = [
            F.when(flag == 1, 1 << bit).otherwise(0) for bit, flag in enumerate(chunk)
        ]
        bitmasks.append(sum(bit_values, F.lit(0).cast("bigint")).alias(name))
        bits += [F.getbit(name, F.lit(bit)) for bit in range(len(chunk))]
    return bitmasks, bits


def build_genre_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each user's total genre occurrences (``entry_count``) and shares (``profile``)."""
    bitmasks, flags = _pack_flags(list(get_known_genre_flags(movies).values()))
    interactions = ratings.select("user_id", "movie_id")
    num_partitions = estimate_num_partitions(interactions)
    hot_keys = HotKeys.find(interactions, ["user_id"])
    joined_df = lookup_join(
        interactions,
        movies.select("movie_id", *bitmasks),
        "movie_id",
        tasks=num_partitions,
    )
    if not fits_in_tasks(interactions):
        joined_df = hot_keys.deal(joined_df, num_partitions)
    merged_counts = [F.sum(F.col("counts")[index]) for index in range(len(flags))]
    entry_count = F.aggregate(
        "counts", F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    return (
        joined_df.groupBy(hot_keys.salted_keys)
        .agg(F.array(*map(F.sum, flags)).alias("counts"))
        .groupBy("user_id")
        .agg(F.array(*merged_counts).alias("counts"))
        .withColumn("entry_count", entry_count)
        .filter(F.col("entry_count") > 0)
        .withColumn(
            "profile", F.transform("counts", lambda count: count / F.col("entry_count"))
        )
        .drop("counts")
    )


def _assign_nearest_centroid(
    profiles: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    def squared_distance(centroid: Column) -> Column:
        diffs = F.zip_with("profile", centroid, lambda x, y: x - y)
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    distances = F.transform(
        literal_array(centroids, ArrayType(DOUBLE)), squared_distance
    )
    nearest_index = F.array_position("distances", F.col("distance")) - 1
    return (
        profiles.withColumn("distances", distances)
        .withColumn("distance", F.array_min("distances"))
        .withColumn("cluster_id", nearest_index.cast("int"))
        .drop("distances")
    )


def cluster_profiles(
    profiles: DataFrame, k: int = NUM_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Add each profile's k-means ``cluster_id``.

    K-means can produce fewer than ``k`` clusters when many profiles are identical. In that case,
    the profile farthest from its centroid becomes a new centroid, until there are ``k`` non-empty
    clusters or every profile coincides with a centroid.
    """
    profiles, row_count = materialize_with_count(profiles)
    centroids = []
    if row_count:
        vectors = profiles.select(array_to_vector("profile").alias("features"))
        model = KMeans(k=k, tol=TOLERANCE, seed=seed).fit(vectors)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        clustered_df, metrics = materialize_with_metrics(
            _assign_nearest_centroid(profiles, centroids),
            worst=F.max("distance"),
            **{
                f"size_{index}": F.count_if(F.col("cluster_id") == index)
                for index in range(k)
            },
        )
        centroids = [
            centroid
            for index, centroid in enumerate(centroids)
            if metrics[f"size_{index}"]
        ]
        if len(centroids) == k or not metrics["worst"]:
            return clustered_df.drop("distance")
        centroids.append(
            clustered_df.orderBy(F.desc("distance"), "user_id").head().profile
        )


def describe_clusters(clustered_df: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Return the user count and mean share of each genre per cluster."""
    mean_shares = [
        F.avg(F.col("profile")[index]).alias(name) for index, name in enumerate(genres)
    ]
    return clustered_df.groupBy("cluster_id").agg(
        F.count("*").alias("user_count"), *mean_shares
    )
