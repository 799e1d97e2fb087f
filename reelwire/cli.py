"""Command-line interface: ``python -m reelwire <command>``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.learning.sentiment import SentimentModel
from reelwire.news.collection import MAX_ARTICLES
from reelwire.news.crawler import FetchLog, HttpFetcher, crawl
from reelwire.news.monitoring import fetch_failure_report
from reelwire.news.scoring import Scorer, lexicon_scorer
from reelwire.plans.news_job import run_news_job
from reelwire.plans.ratings_job import RatingsJob
from reelwire.plans.weekday import RETRY_DELAY_SECONDS, run_weekday
from reelwire.ratings.dataset import MEMBER_FOLDER
from reelwire.session import create_cluster_session, create_local_session
from reelwire.sources.inputs import read_input, read_inputs
from reelwire.sources.tables import Table, read_table


def _read_fetches(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.fetch_log:
        return FetchLog(spark, args.fetch_log).read(args.day)
    return read_input(spark, args.data, "page_fetches").filter(
        F.col("run_date") <= args.day
    )


def _load_scorer(spark: SparkSession, args: argparse.Namespace) -> Scorer:
    return SentimentModel.load(spark, args.model) if args.model else lexicon_scorer


def _run_crawl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch the day's listings and articles into a fetch log."""
    tickers, sources = read_inputs(spark, args.data, "tickers", "news_sources")
    fetcher = HttpFetcher(tasks_per_host=args.tasks_per_host, pause_seconds=args.pause)
    fetch_log = FetchLog(spark, args.fetch_log, fetcher)
    options = {"max_articles": args.max_articles, "retry_failed": args.retry_failed}
    return fetch_failure_report(crawl(tickers, sources, fetch_log, args.day, **options))


def _run_news(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Collect, clean and score the crawled articles, and store the unseen ones."""
    tickers, sources = read_inputs(spark, args.data, "tickers", "news_sources")
    options = {"max_articles": args.max_articles, "scorer": _load_scorer(spark, args)}
    result = run_news_job(
        tickers, sources, _read_fetches(spark, args), args.store, **options
    )
    return result.offered_per_ticker.orderBy("run_date", "ticker")


def _run_ratings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load ratings from archives or unpacked files, and publish the four reports."""
    options = {
        name: getattr(args, name) for name in ("strict", "member_folder", "unpacked")
    }
    job = RatingsJob(spark, args.archives, args.target, args.output, **options)
    return job.run().orderBy("report", "rank", "label", "age_group")


def _run_weekday(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the news job and then the ratings job, skipping steps finished for the day."""
    tickers, sources = read_inputs(spark, args.data, "tickers", "news_sources")
    return run_weekday(
        args.day,
        args.output,
        tickers=tickers,
        sources=sources,
        fetches=_read_fetches(spark, args),
        archives=args.archives,
        target=args.target,
        unpacked=args.unpacked,
        strict=args.strict,
        scorer=_load_scorer(spark, args),
        member_folder=args.member_folder,
        retry_delay=args.retry_delay,
    )


def _show_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print a table that a job has written, sorted by its first column."""
    df = read_table(spark, args.table)
    return df.orderBy(df.columns[0])


def _print_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that hold a table's current rows, for readers of plain Parquet."""
    for path in Table(spark, args.table).paths:
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    today = datetime.now(timezone.utc).date()
    option_specs = {
        "--data": dict(required=True, help="folder of the input tables"),
        "--day": dict(
            type=date.fromisoformat, default=today, help="the run's day; today in UTC"
        ),
        "--model": dict(help="saved sentiment model to use instead of the word lists"),
        "--max-articles": dict(
            type=int, default=MAX_ARTICLES, help="per ticker and source"
        ),
        "--store": dict(required=True, help="the score store, created if missing"),
        "--archives": dict(help="folder of ZIP files, or the URL of one"),
        "--unpacked": dict(
            help="folder of unpacked files, used instead if it holds any"
        ),
        "--member-folder": dict(
            default=MEMBER_FOLDER, help="folder of the files in an archive"
        ),
        "--target": dict(required=True, help="title to find similar titles for"),
        "--output": dict(required=True, help="folder for the tables"),
        "--strict": dict(action="store_true", help="fail on bad archives and lines"),
        "--retry-delay": dict(
            type=float, default=RETRY_DELAY_SECONDS, help="in seconds"
        ),
        "--retry-failed": dict(action="store_true", help="request failed URLs again"),
        "--tasks-per-host": dict(
            type=int, default=HttpFetcher.tasks_per_host, help="at one time"
        ),
        "--pause": dict(
            type=float, default=0.0, help="seconds between a task's requests"
        ),
        "table": dict(help="the table's folder"),
    }
    parser = argparse.ArgumentParser(prog="reelwire")
    parser.add_argument(
        "--local", action="store_true", help="run on this machine's cores"
    )
    parser.add_argument("--rows", type=int, default=20, help="result rows to print")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names:
            subparser.add_argument(option, **option_specs[option])
        return subparser

    news_opts = ("--data", "--day")
    ratings_opts = (
        "--archives",
        "--unpacked",
        "--member-folder",
        "--target",
        "--output",
    )
    fetch_opts = ("--retry-failed", "--tasks-per-host", "--pause")
    crawl_parser = add_command(
        "crawl", _run_crawl, *news_opts, "--max-articles", *fetch_opts
    )
    crawl_parser.add_argument("--fetch-log", required=True, help="the log to add to")
    news_parser = add_command(
        "news", _run_news, *news_opts, "--store", "--model", "--max-articles"
    )
    weekday_parser = add_command(
        "weekday", _run_weekday, *news_opts, *ratings_opts, "--model", "--retry-delay"
    )
    weekday_parser.add_argument(
        "--strict", action="store_true", help="fail the day on a corrupt download"
    )
    for command_parser in (news_parser, weekday_parser):
        command_parser.add_argument(
            "--fetch-log", help="the crawl's log; else the page_fetches input"
        )
    add_command("ratings", _run_ratings, *ratings_opts, "--strict")
    add_command("show", _show_table, "table")
    add_command("paths", _print_paths, "table")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelwire").setLevel(logging.INFO)
    spark = spark or (
        create_local_session() if args.local else create_cluster_session()
    )
    if (result := args.run(spark, args)) is not None:
        result.show(args.rows, truncate=60)
