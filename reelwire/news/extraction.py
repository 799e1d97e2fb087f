"""Link and article extraction from DataFrames of web pages."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.functions import markup
from reelwire.functions.arrays import bind_once
from reelwire.functions.markup import Selector
from reelwire.functions.text import strip_whitespace
from reelwire.news.layouts import ANY_ARTICLE_BODY, Layout
from reelwire.operators.frames import repartition_if_small, with_column_no_inline
from reelwire.sources.http import MIN_ERROR_STATUS

NO_TITLE = "No Title"


def has_usable_page() -> Column:
    """Return whether a fetch log row has a non-error status and HTML. The result is never null."""
    status = F.col("status")
    return status.isNotNull() & (status < MIN_ERROR_STATUS) & F.col("html").isNotNull()


def filter_fetched_pages(fetches: DataFrame) -> DataFrame:
    """Keep fetches with a usable page, repartitioning small inputs so parsing uses all cores."""
    return repartition_if_small(fetches.filter(has_usable_page()), "fetch_id")


def article_selectors(body: Selector) -> tuple[Selector, ...]:
    """Return the selectors that an outline must include for ``article_in``."""
    return body, markup.TITLE, markup.PARAGRAPH


def article_in(page: Column, body: Selector) -> Column:
    """Extract undecoded ``title`` and ``paragraphs`` from an outline, or null if it has no body."""
    title = markup.element_text(page, markup.TITLE)
    paragraphs = markup.paragraphs(page, body)
    article = F.struct(title.alias("title"), paragraphs.alias("paragraphs"))
    return F.when(markup.has_element(page, body), article)


def _extract_from_html(
    selectors: Sequence[Selector], extractor: Callable[[Column], Column]
) -> Column:
    """Run ``extractor`` on the ``html`` outline; skip to null if the first selector can't match."""
    html = F.col("html")
    extracted = bind_once(markup.outline(html, *selectors), extractor)
    return F.when(markup.may_contain(html, selectors[0]), extracted)


def with_title_and_text(df: DataFrame) -> DataFrame:
    """Add decoded ``title`` and ``text`` from the ``article`` struct produced by ``article_in``."""
    decoded = df.withColumns(
        {
            "title": markup.plain_text(F.col("article.title")),
            "text": markup.plain_text(F.array_join("article.paragraphs", " ")),
        }
    )
    title = F.when(F.col("title") != "", strip_whitespace(F.col("title"))).otherwise(
        NO_TITLE
    )
    return decoded.withColumn("title", title)


def explode_links(df: DataFrame, links: Column, *keep_cols: str) -> DataFrame:
    """Explode a layout's links into rows with a 1-based ``link_pos`` and decoded link fields."""
    exploded = df.select(*keep_cols, F.posexplode(links).alias("pos", "link"))
    fields = exploded.schema["link"].dataType.names
    decoders = dict.fromkeys(fields, markup.plain_text) | {
        "href": markup.attribute_value
    }
    return exploded.select(
        *keep_cols,
        (F.col("pos") + 1).alias("link_pos"),
        *[decoders[name](F.col("link")[name]).alias(name) for name in fields],
    )


def extract_links(fetches: DataFrame, layout: Layout) -> DataFrame:
    """Extract links matching the layout from every fetched page, including duplicate fetches."""
    pages = filter_fetched_pages(fetches).withColumnRenamed("url", "listing_url")
    links_col = _extract_from_html(layout.link_selectors, layout.links)
    links = explode_links(pages, links_col, "fetch_id", "listing_url")
    return links.select("fetch_id", "link_pos", "listing_url", *links.columns[3:])


def parse_article_pages(
    pages: DataFrame, body: Selector = ANY_ARTICLE_BODY
) -> DataFrame:
    """Keep pages matching the ``body`` selector, replacing ``html`` with an ``article`` struct."""
    article = _extract_from_html(
        article_selectors(body), lambda page: article_in(page, body)
    )
    parsed = with_column_no_inline(pages, "article", article)
    return parsed.filter(F.col("article").isNotNull()).drop("html")


def extract_articles(pages: DataFrame, body: Selector = ANY_ARTICLE_BODY) -> DataFrame:
    """Keep pages matching ``body``, replacing ``html`` with title, text and paragraph count."""
    articles = with_title_and_text(parse_article_pages(pages, body))
    return articles.withColumn("paragraph_count", F.size("article.paragraphs")).drop(
        "article"
    )
