"""Pure-Python reference implementation of the news jobs, used to verify the Spark jobs."""

import re
from collections.abc import Iterator
from datetime import date
from functools import cache, cached_property
from typing import NamedTuple

from tests.support.frames import records
from tests.support.plain_html import Page

BODY_CLASS = {"search": "article-body", "feed": "post-content"}


class Link(NamedTuple):
    run_date: date
    ticker: str
    source_id: int
    link_pos: int
    url: str | None
    kind: str
    href: str | None
    heading: str | None


class Article(NamedTuple):
    run_date: date
    ticker: str
    source_id: int
    link_pos: int
    url: str
    title: str
    text: str


def listing_url(source: dict, ticker: str) -> str:
    template = source["url_template"]
    return (
        template.replace("{}", ticker.replace(" ", "+"))
        if source["kind"] == "search"
        else template
    )


@cache
class Crawl:
    def __init__(self, data_dir: str):
        tickers = sorted(
            records(data_dir, "tickers"), key=lambda row: row["ticker_pos"]
        )
        self.tickers = [row["ticker"] for row in tickers]
        self.all_sources = records(data_dir, "news_sources")
        self.kinds = {
            source["source_id"]: source["kind"] for source in self.all_sources
        }
        supported_sources = [
            source for source in self.all_sources if source["kind"] in BODY_CLASS
        ]
        self.sources = sorted(
            supported_sources, key=lambda row: (row["kind"] == "feed", row["source_id"])
        )
        self.stored_titles = {
            row["title"] for row in records(data_dir, "sentiment_scores")
        }
        fetch_log = sorted(
            records(data_dir, "page_fetches"), key=lambda row: row["fetch_id"]
        )
        self.runs = sorted({row["run_date"] for row in fetch_log})
        self.fetched = [
            (row, Page(row["html"]))
            for row in fetch_log
            if row["status"] is not None
            and row["status"] < 400
            and row["html"] is not None
        ]
        self.pages = {
            (row["run_date"], row["url"]): page for row, page in reversed(self.fetched)
        }

    def visits(self) -> Iterator[list[Link]]:
        """Yield the listing page's links for each run date, ticker and source, in crawl order."""
        for run_date in self.runs:
            for ticker in self.tickers:
                for source in self.sources:
                    page = self.pages.get(
                        (run_date, listing_url(source, ticker)), Page("")
                    )
                    kind = source["kind"]
                    prefix = source["url_prefix"] if kind == "search" else ""
                    search_results = [(href, None) for href in page.heading_links()]
                    links = []
                    for pos, (href, heading) in enumerate(
                        page.cards() if kind == "feed" else search_results, 1
                    ):
                        url = None if href is None else prefix + href
                        links.append(
                            Link(
                                run_date,
                                ticker,
                                source["source_id"],
                                pos,
                                url,
                                kind,
                                href,
                                heading,
                            )
                        )
                    yield links

    @cached_property
    def links(self) -> list[Link]:
        return [link for listing_links in self.visits() for link in listing_links]

    @cached_property
    def candidates(self) -> list[Link]:
        return [
            link
            for link in self.links
            if link.link_pos <= (50 if link.kind == "feed" else 5)
        ]

    @cached_property
    def matching(self) -> list[Link]:
        return [
            link
            for link in self.candidates
            if link.kind == "search"
            or link.ticker.lower() in (link.heading or "").lower()
        ]

    def paragraphs(self, link: Link) -> list[str] | None:
        page = self.pages.get((link.run_date, link.url))
        return page and page.paragraphs("div", BODY_CLASS[link.kind])

    @cached_property
    def usable(self) -> list[Link]:
        return [link for link in self.matching if self.paragraphs(link) is not None]

    @cached_property
    def found(self) -> list[Article]:
        link_counts, articles = {}, []
        for link in self.usable:
            link_counts[link[:3]] = link_counts.get(link[:3], 0) + 1
            if link_counts[link[:3]] <= 5:
                title = self.pages[link.run_date, link.url].title()
                articles.append(
                    Article(*link[:5], title, " ".join(self.paragraphs(link)))
                )
        return articles

    @cached_property
    def offered(self) -> list[Article]:
        articles_by_key = {}
        for article in self.found:
            text = re.sub(r"\s+", " ", article.text).strip()
            dedup_key = (article.run_date, article.ticker, article.title + text[:200])
            articles_by_key.setdefault(dedup_key, article._replace(text=text))
        return list(articles_by_key.values())

    @cached_property
    def added(self) -> list[Article]:
        articles_by_title = {}
        for article in self.offered:
            if article.title not in self.stored_titles:
                articles_by_title.setdefault(article.title, article)
        return list(articles_by_title.values())
