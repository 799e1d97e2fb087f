"""Tests for HTML extraction. All pages are synthetic, and many are deliberately malformed."""

import random

import pytest
from pyspark.sql import functions as F

from reelwire.functions.markup import Selector
from reelwire.news.extraction import extract_articles, extract_links
from reelwire.news.layouts import FEED_LAYOUT, SEARCH_LAYOUT, FeedLayout, SearchLayout
from tests.support.frames import assert_rows_equal, create_df, collect_rows
from tests.support.plain_html import Page

BODY_START_TAG = '<div class="article-body">'

HTML_FRAGMENTS = [
    *[
        BODY_START_TAG,
        "<DIV id=x CLASS='wide post-content'>",
        "<div class=article-body-locked>",
        "<div>",
    ],
    *[
        '<div data-class="article-body">',
        '<div title="a > b" class = article-body>',
        "<div/>",
    ],
    *[
        "</div>",
        "</DIV >",
        "<p>",
        "<p>",
        "<P class='x'>",
        "</p>",
        "<p/>",
        "<pre>",
        "<br/>",
        "<b>",
    ],
    *[
        '<h3 class="title">',
        "<H3 CLASS=title>",
        '<h3 class="Title">',
        "<h3>",
        "</h3>",
        "</h3>",
    ],
    *[
        '<a href="/a?x&amp;y">',
        "<A HREF='/b'>",
        "<a href=/c/>",
        "<a href>",
        '<a href="">',
        "</a>",
    ],
    *[
        '<a data-href="no" name="href=no">',
        '<a title="<p>" class="post-card-image-link" href=" d">',
    ],
    *[
        "<a class='x\npost-card-image-link'>",
        '<h2 class="post-card-title">',
        "<h2>",
        "</h2>",
    ],
    *[
        "<!-- <p>hidden</div> -->",
        "<script>a<b; '<p><!--'</script>",
        "<STYLE>p{}</STYLE>",
    ],
    *["<!-->", "<!--->", "<!-- <p>hidden --!>", "<!---->", "<!-- -- > <p> --->"],
    *[
        '<h3 class="t&#105;tle">',
        "<div class=article&#x2D;body>",
        '<h3 class="x&#32title&Tab;">',
    ],
    *[
        '<h3 class="titl&#1011;">',
        '<h3 class="t&amp;#105;tle">',
        "<h2 class='post&#45card-title'>",
    ],
    *[
        '<img alt="<script>">',
        "<!DOCTYPE html>",
        "<?xml v?>",
        "text",
        " more\n",
        "1 < 2 > 0 ",
    ],
    *[
        "&amp;lt;",
        "&nbsp;",
        "&#8220;",
        "&#x1F600;",
        "&lt;p&gt;",
        "R&",
        "copy; ",
        "é",
        "$1\\",
        "\x00",
    ],
]


def create_fetches_df(spark, *pages):
    df = create_df(spark, "fetch_id bigint, html string", *enumerate(pages))
    return df.withColumns({"url": F.lit("u"), "status": F.lit(200)})


def article(spark, html):
    articles_df = extract_articles(create_fetches_df(spark, html)).select(
        "title", "text", "paragraph_count"
    )
    return next(iter(collect_rows(articles_df)), None)


@pytest.fixture(scope="module")
def tag_soup():
    rng = random.Random(5)
    return [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(60))) + "<hr>"
        for _ in range(3000)
    ]


def test_articles_in_tag_soup_match_reference_parser(spark, tag_soup):
    bodies = [
        Page(html).paragraphs("div", "article-body", "post-content")
        for html in tag_soup
    ]
    expected = [
        (fetch_id, " ".join(body), len(body))
        for fetch_id, body in enumerate(bodies)
        if body is not None
    ]
    articles_df = extract_articles(create_fetches_df(spark, *tag_soup))
    assert_rows_equal(
        articles_df.select("fetch_id", "text", "paragraph_count"), expected
    )


def test_heading_links_in_tag_soup_match_reference_parser(spark, tag_soup):
    expected = [
        (fetch_id, pos, "u", href)
        for fetch_id, html in enumerate(tag_soup)
        for pos, href in enumerate(Page(html).heading_links(), 1)
    ]
    assert_rows_equal(
        extract_links(create_fetches_df(spark, *tag_soup), SEARCH_LAYOUT), expected
    )


def test_cards_in_tag_soup_match_reference_parser(spark, tag_soup):
    expected = [
        (fetch_id, pos, "u", *card)
        for fetch_id, html in enumerate(tag_soup)
        for pos, card in enumerate(Page(html).cards(), 1)
    ]
    assert_rows_equal(
        extract_links(create_fetches_df(spark, *tag_soup), FEED_LAYOUT), expected
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<title>T</title><p>no body</p>", None),
        (f"<!-- {BODY_START_TAG} -->", None),
        (
            f"<title>\n T&nbsp;</title><title>U</title>{BODY_START_TAG}</div>",
            ("T", "", 0),
        ),
        (
            f"<title></title>{BODY_START_TAG}<p>a<p>b</p>c</div><p>d",
            ("No Title", "a b", 2),
        ),
        (f"<title> </title>{BODY_START_TAG}<p></p><p></p>", ("", " ", 2)),
        (f"{BODY_START_TAG}<p>a</div>{BODY_START_TAG}<p>b</div>", ("No Title", "a", 1)),
        (f"{BODY_START_TAG}<p>cut off <a href='", ("No Title", "cut off ", 1)),
        (f"{BODY_START_TAG}<p>a<!-- never closed <p>b", ("No Title", "a", 1)),
        (
            f"<!-->{BODY_START_TAG}<p>a<!--->b<!-- c --!>d<!-- e -->",
            ("No Title", "abd", 1),
        ),
        ('<div class="article&#45;body"><p>a &copy2024', ("No Title", "a ©2024", 1)),
        (f"{BODY_START_TAG}<p>a<script>never closed <p>b", ("No Title", "a", 1)),
        (
            f"{BODY_START_TAG}<p>&#0;&#xD800;&#99999999;&nope;",
            ("No Title", "\ufffd" * 3 + "&nope;", 1),
        ),
        (f"{BODY_START_TAG}<p>&#{'9' * 5000};", ("No Title", "\ufffd", 1)),
    ],
    ids=lambda value: str(value)[:60],
)
def test_article_edge_cases(spark, html, expected):
    assert article(spark, html) == expected


def test_link_edge_cases(spark):
    query_url = "/a?id=1&region=in&section=2&timestamp=3&currency=4&copy=5"
    href_by_html = {
        '<!--><h3 class="title"><a href="/e">x</a></h3>': "/e",
        '<!-- x --!><h3 class="title"><a href="/e">x</a></h3>': "/e",
        '<h3 class="t&#105;tle"><a href="/e">x</a></h3>': "/e",
        f'<h3 class="title"><a href="{query_url}">': query_url,
        '<h3 class="title"><a href="/a?b&amp;c=&reg;&#38d=&reg-&notit;">': "/a?b&c=®&d=®-&notit;",
    }
    links_df = extract_links(
        create_fetches_df(spark, *href_by_html), SEARCH_LAYOUT
    ).select("fetch_id", "href")
    assert_rows_equal(links_df, enumerate(href_by_html.values()))


@pytest.mark.parametrize(
    "filler", ["<div>", "<a ", "<", '<a b="', "<!", "<p x=y ", "word ", "<b>"]
)
def test_large_malformed_page_does_not_fail_or_hang(spark, filler):
    assert (
        article(spark, f"<title>T</title>{BODY_START_TAG}<p>" + filler * 200_000)[0]
        == "T"
    )


def test_extracts_links_with_custom_selectors(spark):
    fetches_df = create_fetches_df(
        spark, "<li class=hit><li>x</li><a href=1></li><b class='c.d' href=2></b><h1>H"
    )
    search_layout = SearchLayout(heading=Selector("LI", ("hit",)))
    feed_layout = FeedLayout(card=Selector("b", ("c.d",)), heading=Selector("h1"))
    assert collect_rows(extract_links(fetches_df, search_layout)) == [(0, 1, "u", "1")]
    assert collect_rows(extract_links(fetches_df, feed_layout)) == [
        (0, 1, "u", "2", "H")
    ]
