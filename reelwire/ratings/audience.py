"""User demographics and audience segmentation by age and occupation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.functions.numbers import right_closed_bin, round_half_even
from reelwire.operators.frames import create_literal_df
from reelwire.schemas import BIGINT, STRING, schema

# Exclusive lower edge of each age group. A group ends at the next edge; the last is unbounded.
AGE_GROUPS = {"20-25": 19, "26-35": 25, "36-45": 35, "46+": 45}
NO_AGE_GROUP = "none"

SEGMENT_KEYS = ["occupation", "age_group"]


def age_group(age_groups: Mapping[str, int] = AGE_GROUPS) -> Column:
    """Bin the ``age`` column, returning null if the age is missing or below all groups."""
    return right_closed_bin(F.col("age"), age_groups).alias("age_group")


def get_user_demographics(
    users: DataFrame, age_groups: Mapping[str, int] = AGE_GROUPS
) -> DataFrame:
    """Return each user's occupation and age group, either of which may be null."""
    return users.select("user_id", "occupation", age_group(age_groups))


def get_user_segments(
    users: DataFrame, age_groups: Mapping[str, int] = AGE_GROUPS
) -> DataFrame:
    """Return the segment of each user who has both an occupation and an age group."""
    has_segment = F.col("occupation").isNotNull() & (
        F.col("age") > min(age_groups.values())
    )
    return get_user_demographics(users.filter(has_segment), age_groups)


def mean_age_by_occupation(users: DataFrame, digits: int | None = 2) -> DataFrame:
    """Compute the mean age per occupation, including users with no ratings."""
    mean_age = F.avg("age") if digits is None else round_half_even(F.avg("age"), digits)
    users_with_occupation = users.filter(F.col("occupation").isNotNull())
    return users_with_occupation.groupBy("occupation").agg(mean_age.alias("mean_age"))


def age_group_bins(
    users: DataFrame, age_groups: Mapping[str, int] = AGE_GROUPS
) -> DataFrame:
    """Return bin edges and user stats per age group, including empty bins and unbinned users."""
    edges = sorted(age_groups.values())
    next_edge = dict(zip(edges, edges[1:]))
    bins = [(label, edge, next_edge.get(edge)) for label, edge in age_groups.items()]
    bins_df = create_literal_df(
        users.sparkSession,
        [*bins, (NO_AGE_GROUP, None, None)],
        schema(age_group=STRING, lower_edge=BIGINT, upper_edge=BIGINT),
    )
    label = F.coalesce(age_group(age_groups), F.lit(NO_AGE_GROUP)).alias("age_group")
    bin_stats = users.groupBy(label).agg(
        F.count("*").alias("user_count"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )
    last_upper_edge = F.when(
        F.col("lower_edge").isNotNull(), F.greatest("max_age", "lower_edge") + 1
    )
    return (
        bins_df.join(bin_stats, "age_group", "left")
        .withColumn("upper_edge", F.coalesce("upper_edge", last_upper_edge))
        .fillna({"user_count": 0})
    )
