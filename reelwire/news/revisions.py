"""The version history of each article URL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.news.cleaning import SCRAPE_ORDER, normalize
from reelwire.operators.ranking import keep_first, add_global_row_number
from reelwire.operators.skew import lookup_join


def _with_offset_row(
    df: DataFrame, index_col: str, offset: int, output_col: str
) -> DataFrame:
    """Add the row at ``index_col + offset`` as a struct column, like a global lead or lag."""
    shifted = df.select(
        (F.col(index_col) - offset).alias(index_col), F.struct("*").alias(output_col)
    )
    return df.join(shifted, index_col, "left")


def _change_type() -> Column:
    """Classify the change from the previous article (``before``); null if unchanged."""
    title_diff, text_diff = (
        F.col(name) != F.col("before")[name] for name in ("title_hash", "text_hash")
    )
    is_first = ~F.col("url").eqNullSafe(F.col("before.url"))
    return (
        F.when(is_first, "first")
        .when(title_diff & text_diff, "both")
        .when(title_diff, "title")
        .when(text_diff, "text")
    )


def article_revisions(articles: DataFrame) -> DataFrame:
    """Return one row per URL and version (consecutive articles with the same cleaned title and text).

    Articles missing a URL, title or text are excluded, and duplicate rows count once. Articles are
    compared by hash using global row numbers, so a frequently scraped URL is not sorted by a
    single task, and texts are shuffled only once.
    """
    valid = normalize(articles).filter("url != '' AND title != '' AND text != ''")
    hashes = [
        F.unhex(F.sha2(name, 256)).alias(f"{name}_hash") for name in ("title", "text")
    ]
    order_by = ["url", *SCRAPE_ORDER]
    scraped, total = add_global_row_number(
        valid.select(*order_by, *hashes).distinct(), order_by, "position"
    )

    changes = _with_offset_row(scraped, "position", -1, "before").withColumn(
        "changed", _change_type()
    )
    version_starts = changes.select(*order_by, "position", "changed").dropna(
        subset=["changed"]
    )
    versions, _ = add_global_row_number(version_starts, ["position"], "number")
    first_versions = versions.filter(F.col("changed") == "first").select(
        "url", F.col("number").alias("one")
    )
    contents = keep_first(
        valid.select("article_id", "title", "text"), ["article_id"], ["title"]
    )
    with_next = _with_offset_row(versions, "number", 1, "next")
    end_position = F.coalesce("next.position", F.lit(total + 1))
    return (
        lookup_join(with_next, first_versions, "url", keys_from=versions)
        .join(contents, "article_id")
        .select(
            "url",
            (F.col("number") - F.col("one") + 1).cast("int").alias("version_no"),
            "title",
            "text",
            F.col("article_id").alias("first_article_id"),
            F.col("run_date").alias("valid_from"),
            F.when(F.col("next.changed") != "first", F.col("next.run_date")).alias(
                "valid_to"
            ),
            (end_position - F.col("position")).alias("article_count"),
            "changed",
        )
    )
