"""End-to-end tests for the jobs and the CLI."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from reelwire import cli
from reelwire.queries import jobs
from reelwire.queries.audience import (
    MEAN_AGE_BY_OCCUPATION_SQL,
    TOP_GENRE_BY_SEGMENT_SQL,
)
from reelwire.queries.defaults import RUN_DAY, TARGET_TITLE
from reelwire.queries.similarity import SIMILAR_MOVIES_SQL
from reelwire.queries.top_rated import TOP_RATED_MOVIES_SQL
from reelwire.sources.tables import Table, read_table
from tests.support import odd_tables
from tests.support.frames import assert_rows_equal, records
from tests.support.plain_news import Crawl
from tests.support.store_checks import assert_store_contents


def test_news_job_output_matches_reference(spark, data_dir, tmp_path):
    crawl = Crawl(data_dir)
    store_df = jobs.news_sentiment_run(spark, data_dir, output=tmp_path)
    assert_store_contents(
        store_df, data_dir, [(a.ticker, a.title, a.text, a.url) for a in crawl.added]
    )
    assert_rows_equal(
        jobs.news_sentiment_run(spark, data_dir, processed_at=None, output=tmp_path),
        store_df,
    )

    found_counts, deduped_counts = (
        Counter(row[:3] for row in rows) for rows in (crawl.found, crawl.offered)
    )
    counts_df = read_table(spark, tmp_path / "sentiment_scores_counts")
    assert_rows_equal(
        counts_df.filter("found_count > 0"),
        [(*key, found_counts[key], deduped_counts[key]) for key in found_counts],
    )


def test_cli_subcommands(spark, odd_dir, tmp_path, capsys):
    def run_cli(*args) -> str:
        cli.main(["--rows", "99", *map(str, args)], spark)
        return capsys.readouterr().out

    archive_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    archive_dir.mkdir()
    for archive in records(odd_dir, "dataset_archives"):
        (archive_dir / archive["archive_name"]).write_bytes(archive["zip_bytes"])
    ratings_args = [
        "--archives",
        archive_dir,
        "--target",
        TARGET_TITLE,
        "--output",
        output_dir,
    ]
    assert "Silent" in run_cli(
        "news", "--data", odd_dir, "--store", output_dir / "sentiment_scores"
    )
    assert "pâtissier" in run_cli("ratings", *ratings_args)
    assert "similar_movies" in run_cli(
        "weekday", "--data", odd_dir, "--day", RUN_DAY, *ratings_args
    )
    assert "Echo" in run_cli("show", output_dir / "similar_movies")
    parquet_df = spark.read.parquet(
        *run_cli("paths", output_dir / "similar_movies").split()
    )
    assert_rows_equal(parquet_df, read_table(spark, output_dir / "similar_movies"))


def test_cli_crawl_logs_failed_fetches_for_news_job(spark, tmp_path, capsys):
    # The transport rejects this fake URL scheme, so no network request is made.
    tables = {
        "tickers": [("Acme", 1)],
        "news_sources": [(1, "F", "feed", "none://feed", "")],
    }
    common_args = [
        "--data",
        odd_tables.write(tmp_path, tables),
        "--fetch-log",
        f"{tmp_path}/log",
    ]
    common_args += ["--day", str(RUN_DAY)]
    cli.main(["crawl", *common_args], spark)
    assert "not an HTTP URL" in read_table(spark, tmp_path / "log").head().error
    cli.main(["news", *common_args, "--store", f"{tmp_path}/store"], spark)
    assert "|2024-04-08|Acme|0|" in capsys.readouterr().out.replace(" ", "")
