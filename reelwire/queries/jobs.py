"""Entry points that run the jobs end to end on a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from reelwire.news.collection import MAX_ARTICLES
from reelwire.news.scoring import Scorer, lexicon_scorer
from reelwire.news.store import mark_new
from reelwire.plans.news_job import run_news_job
from reelwire.plans.ratings_job import RatingsJob
from reelwire.plans.weekday import run_weekday
from reelwire.queries.crawling import CRAWL_TABLES
from reelwire.queries.defaults import (
    RUN_DAY,
    RUN_TIME,
    TARGET_TITLE,
    resolve_output_folder,
)
from reelwire.queries.store import store_in
from reelwire.sources.inputs import read_input, read_inputs


def news_sentiment_run(
    spark: SparkSession,
    data_dir: str,
    max_articles: int = MAX_ARTICLES,
    scorer: Scorer = lexicon_scorer,
    processed_at: datetime | None = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Run the news job on the fetch log and return all stored rows, flagging the new ones."""
    initial_scores = read_input(spark, data_dir, "sentiment_scores")
    run = run_news_job(
        *read_inputs(spark, data_dir, *CRAWL_TABLES),
        store_in(spark, resolve_output_folder(spark, output), initial_scores).path,
        max_articles=max_articles,
        scorer=scorer,
        processed_at=processed_at,
    )
    return mark_new(run.store.read(), initial_scores)


def ratings_analysis_run(
    spark: SparkSession,
    data_dir: str,
    target: str = TARGET_TITLE,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Run the ratings job on the archives and return the rows of its four reports."""
    archives = read_input(spark, data_dir, "dataset_archives")
    return RatingsJob(
        spark, archives, target, resolve_output_folder(spark, output), strict
    ).run()


def weekday_run(
    spark: SparkSession,
    data_dir: str,
    day: date = RUN_DAY,
    target: str = TARGET_TITLE,
    output: str | None = None,
) -> DataFrame:
    """Run the news job, then the ratings job, for one day and return row counts per table."""
    output_dir = resolve_output_folder(spark, output)
    store_in(spark, output_dir, read_input(spark, data_dir, "sentiment_scores"))
    tickers, sources, fetches = read_inputs(spark, data_dir, *CRAWL_TABLES)
    return run_weekday(
        day,
        output_dir,
        tickers=tickers,
        sources=sources,
        fetches=fetches,
        archives=read_input(spark, data_dir, "dataset_archives"),
        target=target,
        processed_at=datetime.combine(day, RUN_TIME.timetz()),
    )
