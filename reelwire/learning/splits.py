"""Temporal train/test split, so models are evaluated on ratings newer than their training data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire import schemas
from reelwire.functions.dates import epoch_seconds
from reelwire.ratings.quality import HIGHEST_RATING, LOWEST_RATING


def split_ratings(
    ratings: DataFrame, test_start_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into train and test sets, with the test set starting on the given UTC date.

    Duplicates, invalid ratings and rows without a timestamp are dropped.
    """
    valid_df = ratings.filter(F.col("rating").between(LOWEST_RATING, HIGHEST_RATING))
    deduplicated_df = valid_df.select(schemas.RATINGS.names).distinct()
    is_train = F.col("unix_timestamp") < epoch_seconds(test_start_date)
    return deduplicated_df.filter(is_train), deduplicated_df.filter(~is_train)
