"""The insults in this file are synthetic test data."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwire.llm import queries
from reelwire.llm.tables import read_corpus_table
from reelwire.llm.toxicity import ToxicityModel, ToxicitySettings, risk_gradients
from tests.llm.support import (
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    collect_rows,
)

INSULTS = ["zonkhead", "zonkface", "zonkbrain", "blarg", "quux"]
LABELS_SCHEMA = "doc_id long, toxic int"


def corpus(spark, seed: int):
    """Generate a corpus in which every fifth document is toxic."""
    rng, texts = Random(seed), []
    for doc_id in range(1500):
        words = generate_words(rng, rng.randint(5, 150))
        words += rng.choices(INSULTS, k=2 * (doc_id % 5 == 0))
        texts.append(" ".join(rng.sample(words, len(words))))
    return documents(spark, *texts)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs = corpus(spark, 1)
    settings = ToxicitySettings(max_toxic=80, max_unlabelled=1000)
    return ToxicityModel.fit(docs, docs.filter("doc_id % 15 = 0"), 0.2, settings)


def test_model_is_robust_to_unlabelled_positives(spark, model):
    for seed in (1, 2):
        retained_labels = [
            row.doc_id % 5 == 0
            for row in model.drop_toxic(corpus(spark, seed)).collect()
        ]
        assert (
            retained_labels.count(False) == 1200
            and retained_labels.count(True) <= 0.1 * 300
        )


def test_gradients_apply_non_negative_risk_correction():
    is_toxic = np.array([True, False, False])
    baseline_gradients = risk_gradients(np.array([0.0, 0.0, 0.0]), is_toxic, 0.4)
    overfit_gradients = risk_gradients(np.array([3.0, -3.0, -3.0]), is_toxic, 0.4)
    assert baseline_gradients == pytest.approx([-0.2, 0.125, 0.125])
    assert list(np.sign(overfit_gradients)) == [1, -1, -1]


def test_handles_edge_case_rows(spark, model):
    toxic_suffix_text = generate_text(3, 200_000) + " BLARG, zonkhead!" * 20
    rows = [
        (1, None),
        (2, ""),
        (None, "ba"),
        (3, "ce"),
        (3, "ce"),
        (4, generate_text(3, 200_000)),
    ]
    docs = create_df(spark, "doc_id long, text string", *rows, (5, toxic_suffix_text))
    clean_df = model.drop_toxic(with_conflicting_columns(docs, "score", "toxic"))
    assert get_executed_plan(clean_df).count("ArrowEvalPython") == 1
    assert_rows_equal(clean_df, [(*row, "score", "toxic") for row in rows])
    assert_rows_equal(model.drop_toxic(docs.limit(0)), [])


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(0, 0), (1, 0), (2, None)], 0.25),
        ([(9, 1), (None, 1), (0, 0)], 0.6),
    ],
)
def test_scores_fall_back_to_prior_without_positive_examples(spark, labels, score):
    docs = documents(spark, "ba", None, "")
    fitted_model = ToxicityModel.from_labels(
        docs, create_df(spark, LABELS_SCHEMA, *labels)
    )
    assert_rows_equal(docs.select(fitted_model.score()), [(score,)] * 3)


def test_model_with_single_positive_example_drops_no_documents(spark):
    docs = with_conflicting_columns(
        documents(spark, "blarg", None, "ba", "ce"), "toxic"
    )
    labels = create_df(spark, LABELS_SCHEMA, (0, 1), (0, 1), (1, 0), (2, 0), (3, 0))
    assert (
        ToxicityModel.from_labels(docs.union(docs), labels).drop_toxic(docs).count()
        == 4
    )


def test_query_is_accurate_on_held_out_data_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_corpus_table(spark, sample_dir, "labels")
    scores = queries.toxicity_scores(spark, sample_dir)
    outcomes = collect_rows(
        scores.filter("held_out").join(labels, "doc_id").select("predicted", "toxic")
    )
    assert (
        outcomes.count((1, 1)) >= 2 * outcomes.count((0, 1))
        and outcomes.count((1, 0)) <= 1
    )

    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = read_corpus_table(spark, sample_dir, "documents")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(queries.toxicity_scores(spark, str(tmp_path)), scores)
