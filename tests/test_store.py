"""Tests for sentiment scoring and the score store."""

import math
import shutil

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelwire.news.scoring import expression_scorer, score_text
from reelwire.news.store import ScoreStore
from reelwire.queries import articles as article_queries
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    records,
    collect_rows,
    session_settings,
)

CANDIDATE_ARTICLES_SCHEMA = (
    "place int, ticker string, title string, text string, url string"
)


def make_constant_scorer(value):
    return expression_scorer(lambda _: F.lit(value))


def scores(spark, texts, **kwargs):
    return [
        row[1]
        for row in collect_rows(
            score_text(create_df(spark, "text string", *zip(texts)), **kwargs)
        )
    ]


def list_paths_recursively(directory):
    return sorted(directory.rglob("*"))


def test_lexicon_distinguishes_positive_and_negative_sentiment(spark):
    texts = [
        "Record PROFIT.",
        "A loss",
        "It did not win",
        "No loss",
        "Not that it matters: a win",
        "Hm",
    ]
    assert scores(spark, texts) == pytest.approx(
        [3 / 4, 1 / 3, 1 / 3, 2 / 3, 2 / 3, 1 / 2]
    )


def test_long_text_is_scored_without_truncation(spark):
    assert scores(spark, ["filler " * 50_000 + "fraud"]) == pytest.approx([1 / 3])


def test_blank_texts_are_neutral_with_pandas_udf_scorer(spark):
    @F.pandas_udf("double")
    def score_by_length(texts: pd.Series) -> pd.Series:
        return texts.map(len) / 10

    texts = [None, "", "\x1c\N{IDEOGRAPHIC SPACE}", "abc"]
    assert scores(spark, texts, scorer=expression_scorer(score_by_length)) == [
        0.5,
        0.5,
        0.5,
        0.3,
    ]


@pytest.mark.parametrize("value", [-0.1, 1.1, math.nan, None])
def test_invalid_score_raises(spark, value):
    assert scores(spark, [" "], scorer=make_constant_scorer(value)) == [0.5]
    with pytest.raises(Exception, match="not within"):
        scores(spark, ["text"], scorer=make_constant_scorer(value))


def test_article_scores_depend_only_on_text(spark, data_dir):
    articles = {row["article_id"]: row for row in records(data_dir, "articles")}
    actual = collect_rows(article_queries.score_text(spark, data_dir))
    score_by_text = {}
    assert sorted(row[0] for row in actual) == sorted(articles)
    for article_id, ticker, is_blank, score in actual:
        text = articles[article_id]["text"]
        assert (ticker, is_blank) == (
            articles[article_id]["ticker"],
            not (text or "").strip(),
        )
        assert score_by_text.setdefault(text, score) == (0.5 if is_blank else score)
    assert len(set(score_by_text.values())) > 2


def test_append_to_a_store_too_large_to_broadcast(spark, tmp_path):
    store = ScoreStore(spark, tmp_path)
    existing_df = create_df(
        spark,
        CANDIDATE_ARTICLES_SCHEMA,
        *[(n, "T", f"title {n * 7919}") for n in range(20_000)],
    )
    store.append_if_absent(existing_df, ["place"])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        incoming_df = create_df(
            spark, CANDIDATE_ARTICLES_SCHEMA, (1, "U", "title 0"), (2, "U", "fresh")
        )
        assert store.append_if_absent(incoming_df, ["place"]) == 1


def test_append_keeps_first_row_per_title_and_skips_incomplete_rows(spark, tmp_path):
    store = ScoreStore(spark, tmp_path).create()
    first_batch = [
        (3, "B", "x"),
        (1, None, "x"),
        (2, "A", "x"),
        (4, "A", None),
        (5, "A", ""),
    ]
    assert (
        store.append_if_absent(create_df(spark, CANDIDATE_ARTICLES_SCHEMA), ["place"])
        == 0
    )
    assert (
        store.append_if_absent(
            create_df(spark, CANDIDATE_ARTICLES_SCHEMA, *first_batch), ["place"]
        )
        == 2
    )
    assert (
        store.append_if_absent(
            create_df(spark, CANDIDATE_ARTICLES_SCHEMA, (0, "C", "X"), (1, "C", "x")),
            ["place"],
        )
        == 1
    )
    stored_df = store.create().read(limit=9).select("id", "ticker", "title")
    assert collect_rows(stored_df) == [(1, "A", "x"), (2, "A", ""), (3, "C", "X")]


def test_scorer_failure_leaves_store_unchanged(spark, tmp_path):
    store = ScoreStore(spark, tmp_path)
    candidates_df = create_df(
        spark,
        CANDIDATE_ARTICLES_SCHEMA,
        *[(n, "T", str(n), "x" * (n % 12)) for n in range(100)],
    )
    store.append_if_absent(candidates_df.where("place < 50"), ["place"])
    rows_before = collect_rows(store.read())
    out_of_range_scorer = expression_scorer(lambda text: F.length(text) / 10)
    with pytest.raises(Exception, match="not within"):
        store.append_if_absent(candidates_df, ["place"], out_of_range_scorer)
    with pytest.raises(Exception, match="not within"):
        store.rescore(out_of_range_scorer)
    assert_rows_equal(store.read(), rows_before)
