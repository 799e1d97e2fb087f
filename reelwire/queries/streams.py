"""Queries that read a table as a stream, process the available data, and return the result.

Rerunning a query with the same ``output`` resumes from its checkpoint and reads only new files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.news.scoring import Scorer, lexicon_scorer
from reelwire.news.store import mark_new
from reelwire.queries import shared_sql as sql
from reelwire.queries.defaults import RUN_TIME, TARGET_TITLE, resolve_output_folder
from reelwire.queries.store import store_in
from reelwire.sources.inputs import read_input, read_inputs, stream_input
from reelwire.streaming import news, ratings


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    scorer: Scorer = lexicon_scorer,
    processed_at: datetime | None = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Clean, score and store incoming articles, and return the table with new rows flagged."""
    output_dir = resolve_output_folder(spark, output)
    initial_scores = read_input(spark, data_dir, "sentiment_scores")
    stream_df = stream_input(spark, data_dir, "articles")
    store = store_in(spark, output_dir, initial_scores)
    job = news.ingest_stream(
        stream_df, store, f"{output_dir}/ingest_checkpoint", scorer, processed_at
    )
    return mark_new(job.drain(), initial_scores)


def stream_search_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the search articles from the page fetch log."""
    tickers, sources = read_inputs(spark, data_dir, "tickers", "news_sources")
    stream_df = stream_input(spark, data_dir, "page_fetches")
    return news.article_stream(
        tickers, sources, stream_df, resolve_output_folder(spark, output)
    ).drain()


def stream_article_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running counts of delivered rows, distinct articles and distinct content hashes."""
    stream_df = stream_input(spark, data_dir, "articles")
    return news.article_count_stream(
        stream_df, resolve_output_folder(spark, output)
    ).drain()


ARTICLE_COUNTS_SQL = f"""
WITH {sql.NORMALIZED_CTE}
SELECT run_date, ticker, count(*) AS delivered_count, count(DISTINCT article_id) AS article_count,
    count(DISTINCT content_hash) AS content_count
FROM normalized JOIN (SELECT article_id FROM articles) USING (article_id)
WHERE ticker IS NOT NULL GROUP BY ALL
"""


def stream_ticker_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each ticker's daily sentiment from the stream of scored articles."""
    stream_df = stream_input(spark, data_dir, "sentiment_scores")
    return news.sentiment_stream(
        stream_df, resolve_output_folder(spark, output)
    ).drain()


DAILY_SENTIMENT_SQL = f"""
SELECT ticker, {sql.SCORE_DATE} AS score_date, count(*) AS article_count,
    count(sentiment_score) AS scored_count, avg(sentiment_score) AS mean_score,
    min(sentiment_score) AS min_score, max(sentiment_score) AS max_score
FROM sentiment_scores WHERE processed_date IS NOT NULL GROUP BY ALL
"""


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each incoming archive's ratings once and aggregate the loaded table by movie."""
    stream_df = stream_input(spark, data_dir, "dataset_archives")
    loaded_ratings = ratings.archive_stream(
        stream_df, resolve_output_folder(spark, output)
    ).drain()
    return (
        loaded_ratings.filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("archive_name").alias("archive_count"),
            F.count("rating").alias("rating_count"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def stream_top_rated_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the top-rated titles from the ratings stream."""
    movies = read_input(spark, data_dir, "movies")
    stream_df = stream_input(spark, data_dir, "ratings")
    return ratings.top_rated_stream(
        stream_df, movies, resolve_output_folder(spark, output)
    ).drain()


def stream_top_genre_by_segment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each segment's most rated genre from the ratings stream."""
    users, movies = read_inputs(spark, data_dir, "users", "movies")
    stream_df = stream_input(spark, data_dir, "ratings")
    return ratings.top_genre_stream(
        users, stream_df, movies, resolve_output_folder(spark, output)
    ).drain()


def stream_similar_movies(
    spark: SparkSession,
    data_dir: str,
    target: str = TARGET_TITLE,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the titles most similar to ``target`` from the ratings stream."""
    movies = read_input(spark, data_dir, "movies")
    stream_df = stream_input(spark, data_dir, "ratings")
    job = ratings.similar_movies_stream(
        stream_df, movies, target, resolve_output_folder(spark, output)
    )
    return job.drain()
