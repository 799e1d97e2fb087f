"""Streaming jobs that update rating reports as ratings or archives arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.parallel import run_concurrently
from reelwire.ratings import genres, similarity, totals
from reelwire.ratings.audience import SEGMENT_KEYS
from reelwire.ratings.dataset import MEMBER_FOLDER, Dataset
from reelwire.ratings.top_rated import LIST_LENGTH, best_titles
from reelwire.scratch import materialize
from reelwire.sources.buckets import BucketedTable
from reelwire.sources.delimited import RATING_FILE
from reelwire.streaming.job import MicroBatch, StreamJob

_RATING_PAIR_KEYS = ["target", "title", "target_rating", "rating"]


def _sum_counts(rows: DataFrame, keys: list[str], count: str) -> DataFrame:
    return rows.groupBy(keys).agg(F.sum(count).alias(count)).filter(F.col(count) != 0)


def top_rated_stream(
    ratings: DataFrame,
    movies: DataFrame,
    output_dir: str,
    min_count: int = totals.MIN_RATINGS,
    k: int = LIST_LENGTH,
) -> StreamJob:
    """Maintain the top-rated movies report. The state store holds one sum and count per movie."""
    report_path = f"{output_dir}/top_rated_movies"

    def process_batch(batch: MicroBatch) -> None:
        batch.publish(
            report_path,
            best_titles(totals.roll_up_by_title(batch.rows, movies), min_count, k),
        )

    movie_totals = totals.aggregate_ratings(ratings, "movie_id")
    return StreamJob(
        movie_totals,
        process_batch,
        f"{report_path}_checkpoint",
        report_path,
        "complete",
    )


def top_genre_stream(
    users: DataFrame, ratings: DataFrame, movies: DataFrame, output_dir: str
) -> StreamJob:
    """Maintain the most rated genre per segment using a small table of running counts.

    The joins run per batch because skewed keys cannot be split in a streaming join.
    """
    report_path = f"{output_dir}/top_genre_by_segment"
    merge_counts = partial(
        _sum_counts, keys=[*SEGMENT_KEYS, "genre"], count="rating_count"
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_counts = genres.segment_genre_counts(users, batch.rows, movies)
        running_counts = batch.merge_into(
            f"{output_dir}/genre_counts", batch_counts, merge_counts
        )
        batch.publish(report_path, genres.get_most_rated_genre(running_counts))

    return StreamJob(ratings, process_batch, f"{report_path}_checkpoint", report_path)


def similar_movies_stream(
    ratings: DataFrame,
    movies: DataFrame,
    target_title: str,
    output_dir: str,
    min_co_occurrence: int = similarity.MIN_CO_OCCURRENCE,
    k: int = similarity.NUM_NEIGHBOURS,
) -> StreamJob:
    """Maintain a report of the titles most similar to ``target_title``.

    For each title, a table counts users per pair of mean ratings for the target and that title.
    Each batch retracts its users' old pairs and adds their new ones, so no error accumulates.
    Rating history is bucketed by user, and a batch reads only the buckets for its own users.
    """
    report_path = f"{output_dir}/similar_movies"
    target_movies = movies.filter(F.col("title") == target_title)
    merge_pair_counts = partial(_sum_counts, keys=_RATING_PAIR_KEYS, count="users")
    merge_strengths = partial(_sum_counts, keys=["title"], count="strength")

    def build_pair_deltas(rating_totals: DataFrame, sign: int) -> DataFrame:
        user_delta = F.lit(sign).cast("bigint").alias("users")
        return similarity.build_co_ratings(rating_totals, movies, target_movies).select(
            *_RATING_PAIR_KEYS, user_delta
        )

    def process_batch(batch: MicroBatch) -> None:
        new_ratings = similarity.to_unit_totals(batch.rows)
        table = batch.table(f"{output_dir}/rating_history", new_ratings.schema)
        history = BucketedTable(table, ["user_id"])
        if batch.is_in(table):
            return
        if table.exists:
            prior_ratings = materialize(history.matching(new_ratings))
            pair_deltas = build_pair_deltas(prior_ratings, -1).unionByName(
                build_pair_deltas(prior_ratings.unionByName(new_ratings), 1)
            )
        else:
            pair_deltas = build_pair_deltas(new_ratings, 1)
        strength_deltas = similarity.count_ratings_by_title(new_ratings, movies)
        pair_counts, strengths = run_concurrently(
            movies.sparkSession,
            [
                partial(
                    batch.merge_into,
                    f"{output_dir}/pair_tally",
                    pair_deltas,
                    merge_pair_counts,
                ),
                partial(
                    batch.merge_into,
                    f"{output_dir}/strengths",
                    strength_deltas,
                    merge_strengths,
                ),
            ],
        )
        scores = similarity.compute_correlations(pair_counts, F.col("users"))
        batch.publish(
            report_path,
            similarity.rank_similar_titles(scores, strengths, min_co_occurrence, k),
        )
        # Commit the history last so that a retried batch reads it in its pre-batch state.
        history.append(new_ratings, batch.progress)

    return StreamJob(ratings, process_batch, f"{report_path}_checkpoint", report_path)


def archive_stream(
    archives: DataFrame, output_dir: str, member_folder: str = MEMBER_FOLDER
) -> StreamJob:
    """Load each incoming archive's ratings exactly once into the ``Dataset`` at ``output_dir``.

    Corrupt archives and malformed lines are recorded in the dataset without failing the stream.
    """
    dataset = Dataset(archives.sparkSession, output_dir, member_folder)

    def process_batch(batch: MicroBatch) -> None:
        dataset.load(batch.rows, [RATING_FILE])

    result_path = f"{output_dir}/{RATING_FILE.dataset}"
    return StreamJob(archives, process_batch, f"{result_path}_checkpoint", result_path)
