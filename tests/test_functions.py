"""Tests for column expressions and report cases with hand-computed expected values."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwire.functions import text
from reelwire.functions.numbers import round_half_even
from reelwire.functions.urls import host, build_search_url
from reelwire.news.cleaning import clean_articles
from tests.support.frames import assert_rows_equal, create_df, collect_rows

TEXT_STRATEGY = st.text(
    text.WHITESPACE + "ab\N{ZERO WIDTH SPACE}\N{GRINNING FACE}", max_size=12
)
ARTICLES_SCHEMA = (
    "article_id long, title string, text string, run_date date, ticker string"
)


def evaluate_expression(spark, expression):
    return collect_rows(spark.range(1).select(expression))[0][0]


def test_whitespace_characters_match_python_isspace(spark):
    characters = [chr(code) for code in range(0x10000) if not 0xD800 <= code <= 0xDFFF]
    df = create_df(spark, "c string", *zip(characters))
    expected = list(zip(filter(str.isspace, characters)))
    assert_rows_equal(df.filter(text.is_blank(F.col("c"))), expected)
    assert_rows_equal(df.filter(text.strip_whitespace(F.col("c")) == ""), expected)
    assert_rows_equal(df.filter(text.collapse_whitespace(F.col("c")) == " "), expected)


@given(st.lists(TEXT_STRATEGY, min_size=30, max_size=60))
def test_whitespace_functions_match_python(spark, texts):
    column = F.col("t")
    functions = [text.strip_whitespace, text.collapse_whitespace, text.is_blank]
    result_df = create_df(spark, "t string", *zip(texts)).select(
        column, *[func(column) for func in functions]
    )
    assert_rows_equal(
        result_df,
        [(t, t.strip(), re.sub(r"\s+", " ", t), not t.strip()) for t in texts],
    )


@given(
    st.lists(
        st.tuples(st.none() | TEXT_STRATEGY, st.none() | TEXT_STRATEGY),
        min_size=20,
        max_size=40,
    )
)
def test_cleaning_is_idempotent_and_independent_of_partitioning(spark, contents):
    articles_df = create_df(
        spark, ARTICLES_SCHEMA, *[(n, *content) for n, content in enumerate(contents)]
    )
    assert_rows_equal(
        clean_articles(clean_articles(articles_df.repartition(5))),
        clean_articles(articles_df),
    )


def test_deduplicates_on_concatenated_title_and_text_prefix(spark):
    prefix = "x" * 199
    contents = [
        ("T", prefix + "ab"),
        ("T", prefix + "ac"),
        ("T", prefix + "bc"),
        ("ab", "c"),
        ("a", "bc"),
    ]
    articles_df = create_df(
        spark, ARTICLES_SCHEMA, *[(n, *content) for n, content in enumerate(contents)]
    )
    assert sorted(row.article_id for row in clean_articles(articles_df).collect()) == [
        0,
        2,
        3,
    ]
    assert clean_articles(articles_df, key_chars=None).count() == 4


def test_content_hash_treats_null_as_empty_string(spark):
    hash_expr = text.content_hash(F.lit("Café"), F.lit(None).cast("string"))
    assert (
        evaluate_expression(spark, hash_expr)
        == hashlib.sha256("Café".encode()).hexdigest()
    )


def test_rounding_matches_numpy(spark):
    values = [n / 1000 for n in range(-2005, 2005, 5)]
    rounded_df = create_df(spark, "x double", *zip(values)).select(
        round_half_even(F.col("x"), 2)
    )
    assert [row[0] for row in collect_rows(rounded_df)] == np.round(values, 2).tolist()


def test_search_url_escapes_only_spaces(spark):
    url = build_search_url(F.lit("/s?q={}&r={}"), F.lit("É & $1 Ltd"))
    assert evaluate_expression(spark, url) == "/s?q=É+&+$1+Ltd&r=É+&+$1+Ltd"


@pytest.mark.parametrize(
    ("url", "expected"),
    [("HTTP://A.b:8?x=c://d", "a.b:8"), ("a.b/c", ""), ("x://h#f/g", "h")],
)
def test_extracts_host_from_url(spark, url, expected):
    assert evaluate_expression(spark, host(F.lit(url))) == expected
