"""Per-ticker sentiment aggregates computed from the score store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwire.functions.dates import utc_date
from reelwire.news.listings import match_ticker_mentions
from reelwire.news.scoring import SCORE_COLUMN
from reelwire.operators.frames import repartition_if_small

TREND_DAYS = 7
PERCENTILES = (10, 50, 90)
# A quantile's rank error is at most the number of scores divided by this value.
QUANTILE_ACCURACY = 10_000


def _with_score_date(stored: DataFrame) -> DataFrame:
    dated = stored.filter(F.col("processed_date").isNotNull())
    return dated.withColumn("score_date", utc_date(F.col("processed_date")))


def daily_sentiment(stored: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute counts and the mean, min and max score per ticker and UTC day. Supports streaming."""
    return (
        _with_score_date(stored)
        .groupBy(*extra_keys, "ticker", "score_date")
        .agg(
            F.count("*").alias("article_count"),
            F.count(SCORE_COLUMN).alias("scored_count"),
            F.avg(SCORE_COLUMN).alias("mean_score"),
            F.min(SCORE_COLUMN).alias("min_score"),
            F.max(SCORE_COLUMN).alias("max_score"),
        )
    )


def sentiment_trend(stored: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Compute each ticker's daily mean score and rolling mean over the last ``days`` calendar days.

    The window runs over daily totals, so each ticker's partition has at most one row per day.
    """
    daily = (
        _with_score_date(stored.filter(F.col(SCORE_COLUMN).isNotNull()))
        .groupBy("ticker", "score_date")
        .agg(
            F.count("*").alias("article_count"), F.sum(SCORE_COLUMN).alias("score_sum")
        )
    )
    ticker_window = Window.partitionBy("ticker").orderBy(F.unix_date("score_date"))
    rolling_window = ticker_window.rangeBetween(1 - days, 0)
    rolling_count = F.sum("article_count").over(rolling_window)
    return daily.select(
        "ticker",
        "score_date",
        "article_count",
        (F.col("score_sum") / F.col("article_count")).alias("mean_score"),
        rolling_count.alias(f"article_count_{days}d"),
        (F.sum("score_sum").over(rolling_window) / rolling_count).alias(
            f"mean_score_{days}d"
        ),
    )


def mention_sentiment(tickers: DataFrame, stored: DataFrame) -> DataFrame:
    """Aggregate sentiment per mentioned ticker, regardless of the ticker an article is stored under."""
    articles = repartition_if_small(stored, "id").withColumnRenamed(
        "ticker", "filed_under"
    )
    counts = {
        "mention_count": F.count("*"),
        "title_count": F.count_if(F.lower("title").contains(F.lower("ticker"))),
        "filed_elsewhere_count": F.count_if(F.col("filed_under") != F.col("ticker")),
    }
    agg_exprs = [
        expr.alias(name)
        for name, expr in (counts | {"mean_score": F.avg(SCORE_COLUMN)}).items()
    ]
    matched = match_ticker_mentions(articles, tickers, "title", "article_text")
    mentions = matched.groupBy("ticker").agg(*agg_exprs)
    return (
        tickers.select("ticker")
        .join(mentions, "ticker", "left")
        .fillna(0, list(counts))
    )


def sentiment_quantiles(
    stored: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate score percentiles per ticker, using sketches that merge across tasks."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(SCORE_COLUMN, fractions, QUANTILE_ACCURACY)
    estimates = [
        quantiles[index].alias(f"p{value}") for index, value in enumerate(percentiles)
    ]
    scored = stored.filter(F.col(SCORE_COLUMN).isNotNull())
    return scored.groupBy("ticker").agg(F.count("*").alias("scored_count"), *estimates)
