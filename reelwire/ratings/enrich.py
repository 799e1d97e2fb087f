"""Denormalized ratings table for ad-hoc analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire import schemas
from reelwire.operators.skew import lookup_join
from reelwire.ratings.audience import age_group
from reelwire.ratings.genres import build_genre_array


def enrich_ratings(
    users: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add user and movie attributes to ratings, dropping rows with an unknown user or movie."""
    ratings = ratings.select(schemas.RATINGS.names)
    user_dim = users.select("user_id", "age", age_group(), "sex", "occupation")
    genres = F.array_join(build_genre_array(movies), "|").alias("genres")
    movie_dim = movies.select("movie_id", "title", genres)
    with_users = lookup_join(ratings, user_dim, "user_id")
    joined = lookup_join(with_users, movie_dim, "movie_id", keys_from=ratings)
    return joined.select(
        *ratings.columns, *user_dim.columns[1:], *movie_dim.columns[1:]
    )
