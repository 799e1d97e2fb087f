"""Group articles into stories, linked directly or transitively by a shared URL or title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.functions.text import strip_whitespace
from reelwire.news.extraction import NO_TITLE
from reelwire.operators.components import connected_components
from reelwire.operators.skew import lookup_join
from reelwire.scratch import materialize


def _links(articles: DataFrame) -> DataFrame:
    """Build edges from each article to the first with the same URL and the first with the same title.

    This star topology gives the same components as all pairs, with at most two edges per article.
    """
    is_placeholder_title = (F.col("kind") == "title") & (F.col("value") == NO_TITLE)
    match_keys = articles.unpivot("article_id", ["url", "title"], "kind", "value")
    match_keys = match_keys.filter((F.col("value") != "") & ~is_placeholder_title)
    first_ids = (
        match_keys.groupBy("kind", "value")
        .agg(F.min("article_id").alias("first_id"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    return lookup_join(match_keys, first_ids, ["kind", "value"])


def story_groups(articles: DataFrame) -> DataFrame:
    """Return each article with its story's id (lowest article id), size, ticker count and first run."""
    title = strip_whitespace(F.col("title")).alias("title")
    nodes = materialize(
        articles.select("article_id", "run_date", "ticker", "url", title).distinct()
    )
    components = connected_components(_links(nodes), "article_id", "first_id")
    members = materialize(
        nodes.join(
            components.toDF("article_id", "component"), "article_id", "left"
        ).select(
            "article_id",
            "run_date",
            "ticker",
            F.coalesce("component", "article_id").alias("story"),
        )
    )
    stories = members.groupBy("story").agg(
        F.min("article_id").alias("story_id"),
        F.count("*").alias("story_size"),
        F.count_distinct("ticker").alias("ticker_count"),
        F.min("run_date").alias("first_run"),
    )
    return lookup_join(members.select("article_id", "story"), stories, "story").drop(
        "story"
    )
