"""Tests for the trained models, evaluated on held-out data."""

from collections import defaultdict

import numpy as np
import pytest
from reelwire.learning.tastes import cluster_profiles
from reelwire.queries import shared_sql as sql
from reelwire.sources.tables import read_table
from tests.support.frames import create_df, records

VALID_RATINGS_SQL = "SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 1 AND 5"
TRAIN_SQL = f"{VALID_RATINGS_SQL} AND unix_timestamp < epoch(DATE '2023-10-01')"
TEST_SQL = f"{VALID_RATINGS_SQL} AND unix_timestamp >= epoch(DATE '2023-10-01')"


def group_movies_by_user(rows) -> dict[int, set]:
    movies_by_user = defaultdict(set)
    for user_id, movie_id, *_ in rows:
        movies_by_user[user_id].add(movie_id)
    return movies_by_user


@pytest.mark.parametrize("different", [1, 3, 8, 9])
def test_skewed_profiles_use_all_possible_clusters(spark, different):
    shares = [n / 1000 for n in range(different)] + [0.0] * 3000
    rows = [(user_id, [share, 1 - share]) for user_id, share in enumerate(shares)]
    assignments_df = cluster_profiles(
        create_df(spark, "user_id long, profile array<double>", *rows)
    )
    assert (
        assignments_df.select("profile", "cluster_id").distinct().count() == different
    )
    assert assignments_df.select("cluster_id").distinct().count() == min(8, different)
