"""Readers for input tables, each stored in the data folder as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reelwire import schemas

SCHEMAS = {
    "users": schemas.USERS,
    "ratings": schemas.RATINGS,
    "dataset_archives": schemas.ARCHIVES,
    "tickers": schemas.TICKERS,
    "news_sources": schemas.NEWS_SOURCES,
    "page_fetches": schemas.PAGE_FETCHES,
    "pages": schemas.PAGES,
    "scrape_batches": schemas.SCRAPE_BATCHES,
    "articles": schemas.ARTICLES,
    "article_labels": schemas.ARTICLE_LABELS,
    "sentiment_scores": schemas.SENTIMENT_SCORES,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. The ``movies`` schema is inferred to pick up new genre flags."""
    reader = spark.read if name == "movies" else spark.read.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_input(spark, data_dir, name) for name in names]


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream requires a folder or a glob pattern; a glob also matches single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
