"""Maintain a table of the latest rating per user and movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire import schemas
from reelwire.operators.frames import can_broadcast
from reelwire.sources.buckets import BucketedTable
from reelwire.sources.tables import Table

RATING_KEYS = ["user_id", "movie_id"]


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest non-null rating per user and movie.

    Null timestamps are treated as oldest, and ties go to the higher rating.
    """
    return (
        ratings.filter(F.col("rating").isNotNull())
        .groupBy(RATING_KEYS)
        .agg(F.max(F.struct("unix_timestamp", "rating")).alias("newest"))
        .select(*RATING_KEYS, "newest.rating", "newest.unix_timestamp")
    )


def upsert_ratings(batch: DataFrame, path: str) -> DataFrame:
    """Upsert a batch, keeping the latest rating per user and movie, and return the updated table.

    Batches may be replayed or arrive out of order. The table is bucketed by user, and only the
    affected buckets are read and rewritten. If the batch is small enough to broadcast, only
    existing rows with matching keys are shuffled; the other rows in those buckets are copied as is.
    """
    target = BucketedTable(
        Table(batch.sparkSession, path, schemas.RATINGS), ["user_id"]
    )
    batch = batch.to(schemas.RATINGS)

    def merge_batch(existing: DataFrame) -> DataFrame:
        if not can_broadcast(batch):
            return target.gathered(get_latest_ratings(existing.unionByName(batch)))
        batch_keys = F.broadcast(batch.select(RATING_KEYS))
        candidates = existing.join(batch_keys, RATING_KEYS, "left_semi").unionByName(
            batch
        )
        unchanged = existing.join(batch_keys, RATING_KEYS, "left_anti")
        return unchanged.unionByName(target.gathered(get_latest_ratings(candidates)))

    target.update(batch, merge_batch)
    return target.table.read()
