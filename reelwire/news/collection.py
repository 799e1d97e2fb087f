"""Collection of each ticker's articles by resolving listing links against the fetch log.

Each page is parsed once, where it is read, to avoid shuffling raw HTML. Links are then resolved by
joining narrow link rows to the parsed pages.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.functions import markup
from reelwire.functions.markup import Selector
from reelwire.news import extraction
from reelwire.news.layouts import FEED, LAYOUTS, SEARCH, Layout
from reelwire.news.listings import (
    VISITING_ORDER,
    match_ticker_mentions,
    build_ticker_listings,
    filter_supported_sources,
)
from reelwire.operators.frames import union_all, with_column_no_inline
from reelwire.operators.ranking import keep_first, top_k_per_group
from reelwire.operators.skew import lookup_join
from reelwire.scratch import materialize

# Maximum articles per ticker, source and run, and maximum cards scanned per feed.
MAX_ARTICLES = 5
MAX_CARDS = 50

PAGE_KEY = ["run_date", "url"]
VISIT_KEY = ["run_date", "ticker", "source_id"]
COLLECTION_ORDER = ["run_date", *VISITING_ORDER, "link_pos"]
ARTICLE_COLUMNS = [*VISIT_KEY, "link_pos", "url", "title", "text"]

_LINK_COLUMNS = [*COLLECTION_ORDER, "ticker", "kind", "url"]


class PagePart(NamedTuple):
    """A parsed page column: its required selectors and a function to extract it from an outline."""

    selectors: Sequence[Selector]
    extract: Callable[[Column], Column]


def link_parts(layouts: Sequence[Layout] = LAYOUTS) -> dict[str, PagePart]:
    """Return the ``<kind>_links`` column definition for each layout."""
    return {
        f"{layout.kind}_links": PagePart(layout.link_selectors, layout.links)
        for layout in layouts
    }


def article_parts(layouts: Sequence[Layout] = LAYOUTS) -> dict[str, PagePart]:
    """Return the ``<kind>_article`` column definition for each layout."""

    def build_part(body: Selector) -> PagePart:
        return PagePart(
            extraction.article_selectors(body),
            partial(extraction.article_in, body=body),
        )

    return {f"{layout.kind}_article": build_part(layout.body) for layout in layouts}


def for_kind(layouts: Sequence[Layout], column_fn: Callable[[str], Column]) -> Column:
    """Select the ``column_fn`` expression that matches each row's source ``kind``."""
    return F.coalesce(
        *[
            F.when(F.col("kind") == layout.kind, column_fn(layout.kind))
            for layout in layouts
        ]
    )


def parse_pages(fetches: DataFrame, parts: Mapping[str, PagePart]) -> DataFrame:
    """Extract ``parts`` from every fetched page, computing each page's outline only once."""
    selectors = [selector for part in parts.values() for selector in part.selectors]
    outline = markup.outline(F.col("html"), *selectors)
    with_outline = with_column_no_inline(
        extraction.filter_fetched_pages(fetches), "outline", outline
    )
    columns = [
        part.extract(F.col("outline")).alias(name) for name, part in parts.items()
    ]
    return with_outline.select(*PAGE_KEY, "fetch_id", *columns)


def deduplicate_fetches(pages: DataFrame) -> DataFrame:
    """Keep the first fetched page per run and URL."""
    return keep_first(pages, PAGE_KEY, ["fetch_id"])


def materialize_pages(fetches: DataFrame, parts: Mapping[str, PagePart]) -> DataFrame:
    """Materialize one parsed page per run and URL for reuse in downstream joins."""
    return materialize(deduplicate_fetches(parse_pages(fetches, parts)))


def get_listing_links(
    listings: DataFrame, pages: DataFrame, kind: str, limit: int | None = None
) -> DataFrame:
    """Return the first ``limit`` links (all if None) per run and listing of the given kind.

    ``url`` is set to the link target. Links without an href get a null URL but keep their position.
    """
    links = F.col(f"{kind}_links")
    listing_pages = pages.filter(F.size(links) > 0).select(
        *PAGE_KEY, (links if limit is None else F.slice(links, 1, limit)).alias("links")
    )
    joined = lookup_join(listings.filter(F.col("kind") == kind), listing_pages, "url")
    exploded = extraction.explode_links(
        joined, F.col("links"), *joined.drop("url", "links").columns
    )
    # This form lets Spark null-check the URL without decoding it in a second Python worker.
    has_url_parts = F.col("url_prefix").isNotNull() & F.col("href").isNotNull()
    prefixed_url = F.when(has_url_parts, F.concat_ws("", "url_prefix", "href"))
    return exploded.withColumn("url", prefixed_url if kind == SEARCH else F.col("href"))


def search_links(
    tickers: DataFrame,
    sources: DataFrame,
    pages: DataFrame,
    max_articles: int = MAX_ARTICLES,
) -> DataFrame:
    """Return the first ``max_articles`` results from each of a ticker's search pages."""
    return get_listing_links(
        build_ticker_listings(tickers, sources), pages, SEARCH, max_articles
    )


def get_feed_cards(
    sources: DataFrame, pages: DataFrame, max_cards: int = MAX_CARDS
) -> DataFrame:
    """Return the first ``max_cards`` cards of each feed. Feeds are shared by all tickers."""
    feeds = filter_supported_sources(sources).withColumnRenamed("url_template", "url")
    return get_listing_links(feeds, pages, FEED, max_cards)


def get_feed_links(
    tickers: DataFrame, sources: DataFrame, pages: DataFrame, max_cards: int = MAX_CARDS
) -> DataFrame:
    """Return each feed's first ``max_cards`` cards, one row per ticker mentioned in the heading."""
    return match_ticker_mentions(
        get_feed_cards(sources, pages, max_cards), tickers, "heading"
    )


def select_candidate_links(
    tickers: DataFrame,
    sources: DataFrame,
    pages: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    max_articles: int = MAX_ARTICLES,
    max_cards: int = MAX_CARDS,
) -> DataFrame:
    """Return the candidate article links per run, ticker and source for the given layouts."""
    links_by_kind = [
        (
            search_links(tickers, sources, pages, max_articles)
            if layout.kind == SEARCH
            else get_feed_links(tickers, sources, pages, max_cards)
        )
        for layout in layouts
    ]
    return (
        union_all(links_by_kind).select(_LINK_COLUMNS).filter(F.col("url").isNotNull())
    )


def join_article_pages(
    links: DataFrame, pages: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Inner join links to the ``article`` parsed with their source's layout in the same run."""
    kinds = [layout.kind for layout in layouts]
    pages_by_kind = [
        pages.select(*PAGE_KEY, F.lit(kind), f"{kind}_article") for kind in kinds
    ]
    articles = union_all(
        [df.toDF(*PAGE_KEY, "kind", "article").dropna() for df in pages_by_kind]
    )
    return lookup_join(links, articles, [*PAGE_KEY, "kind"], costly_facts=True)


def limit_links_per_visit(
    valid_links: DataFrame, max_articles: int = MAX_ARTICLES
) -> DataFrame:
    """Keep the first ``max_articles`` valid links per run, ticker and source."""
    return top_k_per_group(valid_links, VISIT_KEY, ["link_pos"], max_articles).drop(
        "rank"
    )


def linked_articles(
    links: DataFrame,
    pages: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    max_articles: int = MAX_ARTICLES,
) -> DataFrame:
    """Return articles for each visit's first valid links, limiting links before joining text."""
    if any(layout.kind == FEED for layout in layouts):
        links = limit_links_per_visit(
            join_article_pages(links, pages, layouts).drop("article"), max_articles
        )
    joined = join_article_pages(links, pages, layouts)
    return extraction.with_title_and_text(joined).drop("article", "kind")


def collect_articles(
    tickers: DataFrame,
    sources: DataFrame,
    fetches: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    max_articles: int = MAX_ARTICLES,
    max_cards: int = MAX_CARDS,
) -> DataFrame:
    """Return the articles per run, ticker and source, including the ``COLLECTION_ORDER`` columns.

    For search sites, keep the valid articles among the first ``max_articles`` results. For feeds,
    keep the first ``max_articles`` valid articles among the cards that mention the ticker.
    """
    pages = materialize_pages(fetches, link_parts(layouts) | article_parts(layouts))
    links = select_candidate_links(
        tickers, sources, pages, layouts, max_articles, max_cards
    )
    return linked_articles(links, pages, layouts, max_articles)


def build_article_fetch_list(
    tickers: DataFrame,
    sources: DataFrame,
    fetches: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    max_articles: int = MAX_ARTICLES,
) -> DataFrame:
    """Return each run's candidate article URLs with ticker count, first ticker and ``has_page``."""
    pages = materialize_pages(fetches, link_parts(layouts))
    return (
        select_candidate_links(tickers, sources, pages, layouts, max_articles)
        .groupBy(PAGE_KEY)
        .agg(
            F.count_distinct("ticker").alias("ticker_count"),
            F.min_by("ticker", "ticker_pos").alias("first_ticker"),
        )
        .join(pages.select(*PAGE_KEY, F.lit(True).alias("has_page")), PAGE_KEY, "left")
        .fillna({"has_page": False})
    )
