"""Tests extraction, collection and monitoring on full fetch logs against the Python reference."""

from collections import Counter, defaultdict

import pytest

from reelwire.queries import crawling, page_steps
from tests.support.frames import assert_rows_equal, records
from tests.support.plain_html import Page
from tests.support.plain_news import BODY_CLASS, Crawl, listing_url


@pytest.fixture
def crawl(data_dir):
    return Crawl(data_dir)


@pytest.fixture
def article_pages(crawl):
    parsed_pages = [
        (row, page, page.paragraphs("div", *BODY_CLASS.values()))
        for row, page in crawl.fetched
    ]
    return [
        (row["fetch_id"], row["url"], page, body)
        for row, page, body in parsed_pages
        if body is not None
    ]


def test_extracts_heading_links(spark, data_dir, crawl):
    expected = [
        (row["fetch_id"], pos, row["url"], href)
        for row, page in crawl.fetched
        for pos, href in enumerate(page.heading_links(), 1)
    ]
    assert_rows_equal(crawling.extract_heading_links(spark, data_dir), expected)


def test_extracts_feed_cards(spark, data_dir, crawl):
    expected = [
        (row["fetch_id"], pos, row["url"], *card)
        for row, page in crawl.fetched
        for pos, card in enumerate(page.cards(), 1)
    ]
    assert_rows_equal(crawling.extract_feed_cards(spark, data_dir), expected)


def test_extracts_cards_and_headings_as_separate_rows(spark, data_dir, crawl):
    expected = []
    for row, page in crawl.fetched:
        cards = page.find("a", "post-card-image-link")
        for pos, index in enumerate(
            sorted(cards + page.find("h2", "post-card-title")), 1
        ):
            href = page.tokens[index].attributes.get("href")
            element = (
                ("card", href, None)
                if index in cards
                else ("heading", None, page.text(index))
            )
            expected.append((row["fetch_id"], pos, *element))
    assert_rows_equal(page_steps.extract_card_elements(spark, data_dir), expected)


def test_extracts_article_content(spark, data_dir, article_pages):
    expected = [
        (fetch_id, url, page.title(), " ".join(body), len(body))
        for fetch_id, url, page, body in article_pages
    ]
    assert_rows_equal(crawling.extract_article_content(spark, data_dir), expected)
    assert_rows_equal(
        page_steps.default_title(spark, data_dir),
        [(row[0], row[2]) for row in expected],
    )
    assert_rows_equal(
        page_steps.join_paragraphs(spark, data_dir),
        [(row[0], row[3]) for row in expected],
    )


def test_extracts_raw_titles_and_paragraphs(spark, data_dir, article_pages):
    titles = [(fetch_id, page.raw_title()) for fetch_id, _, page, _ in article_pages]
    paragraphs = [
        (fetch_id, *entry)
        for fetch_id, _, _, body in article_pages
        for entry in enumerate(body, 1)
    ]
    assert_rows_equal(page_steps.extract_title(spark, data_dir), titles)
    assert_rows_equal(page_steps.extract_paragraphs(spark, data_dir), paragraphs)


def test_extracts_articles_with_custom_layout(spark, data_dir):
    pages = [(row, Page(row["html"] or "")) for row in records(data_dir, "pages")]
    expected = [
        (row["page_id"], row["url"], page.title(), " ".join(body), len(body))
        for row, page in pages
        if (body := page.paragraphs("article")) is not None
    ]
    assert_rows_equal(crawling.extract_custom_layout(spark, data_dir), expected)


@pytest.mark.parametrize("kind", ["search", "feed"])
def test_collects_articles_by_source_kind(spark, data_dir, crawl, kind):
    expected = [
        article for article in crawl.found if crawl.kinds[article.source_id] == kind
    ]
    assert expected
    assert_rows_equal(getattr(crawling, f"{kind}_articles")(spark, data_dir), expected)


def test_unions_sources_with_salted_joins(spark, odd_dir, as_if_huge):
    crawl = Crawl(odd_dir)
    expected = [
        (*article, int(crawl.kinds[article.source_id] == "feed"))
        for article in crawl.found
    ]
    assert_rows_equal(page_steps.union_sources(spark, odd_dir), expected)


def test_intermediate_collection_steps_match_reference(spark, odd_dir):
    crawl = Crawl(odd_dir)
    search_links = [
        (*link[:4], link.href, link.url)
        for link in crawl.links
        if link.kind == "search"
    ]
    distinct_candidates = {
        (link._replace(ticker=None) if link.kind == "feed" else link)[:5]
        for link in crawl.candidates
    }
    keyword_matches = [
        (*link[:5], link.heading) for link in crawl.matching if link.kind == "feed"
    ]
    assert (
        len(crawl.links) > len(crawl.candidates) > len(crawl.usable) > len(crawl.found)
    )
    assert_rows_equal(page_steps.concat_strings(spark, odd_dir), search_links)
    assert_rows_equal(page_steps.cap_candidates(spark, odd_dir), distinct_candidates)
    assert_rows_equal(page_steps.filter_keyword(spark, odd_dir), keyword_matches)
    assert_rows_equal(
        page_steps.join_links_pages(spark, odd_dir), [link[:5] for link in crawl.usable]
    )
    assert_rows_equal(
        page_steps.cap_successes(spark, odd_dir),
        [article[:5] for article in crawl.found],
    )


def test_article_fetch_list(spark, data_dir, crawl):
    tickers_by_request = defaultdict(list)
    for link in crawl.matching:
        if link.url is not None:
            tickers_by_request[link.run_date, link.url].append(link.ticker)
    expected = [
        (*key, len(set(tickers)), tickers[0], key in crawl.pages)
        for key, tickers in tickers_by_request.items()
    ]
    assert_rows_equal(crawling.article_fetch_list(spark, data_dir), expected)


def test_ingest_counts(spark, data_dir, crawl):
    stage_counts = [
        Counter(row[:3] for row in rows)
        for rows in (crawl.found, crawl.offered, crawl.added)
    ]
    group_keys = [
        (run_date, ticker, source_id)
        for run_date in crawl.runs
        for ticker in crawl.tickers
        for source_id in crawl.kinds
    ]
    expected = [(*key, *(counts[key] for counts in stage_counts)) for key in group_keys]
    assert_rows_equal(crawling.ingest_counts(spark, data_dir), expected)


def test_layout_health(spark, data_dir, crawl):
    fetched_links = defaultdict(dict)
    for link in crawl.links:
        if (link.run_date, link.url) in crawl.pages:
            fetched_links[link.run_date, link.source_id][link.url] = link
    expected = []
    for run_date in crawl.runs:
        for source in crawl.sources:
            urls = {listing_url(source, ticker) for ticker in crawl.tickers}
            pages = [
                crawl.pages[run_date, url]
                for url in urls
                if (run_date, url) in crawl.pages
            ]
            extract_links = (
                Page.cards if source["kind"] == "feed" else Page.heading_links
            )
            links = fetched_links[run_date, source["source_id"]].values()
            empty_listing_count = sum(not extract_links(page) for page in pages)
            missing_body_count = sum(crawl.paragraphs(link) is None for link in links)
            expected.append(
                (
                    run_date,
                    source["source_id"],
                    len(pages),
                    empty_listing_count,
                    len(links),
                    missing_body_count,
                )
            )
    assert_rows_equal(crawling.source_layout_health(spark, data_dir), expected)
