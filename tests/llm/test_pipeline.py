"""The insults and the credential in this file are synthetic test data."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelwire.llm.bpe.tokenizer import Tokenizer
from reelwire.sources.tables import read_table
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support.frames import assert_rows_equal, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA_COLUMNS = ("score", "toxic", "item_id", "size", "x")


def write_test_inputs(spark, data_dir, texts: dict, labels: list, items: list) -> str:
    rows = [
        (doc_id, text, None, None, text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": with_conflicting_columns(
            create_df(spark, DOCUMENTS_SCHEMA, *rows), *EXTRA_COLUMNS
        ),
        "labels": create_df(spark, "doc_id long, toxic int", *labels),
        "benchmark": create_df(spark, "item_id long, text string", *items),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    secret = hashlib.sha1(b"made up").hexdigest()
    item = generate_text(1000, 30)
    clean = {doc_id: generate_text(doc_id, 80) for doc_id in range(200)} | {
        200: None,
        201: "",
        None: "ba",
    }
    toxic = {
        doc_id: f"{generate_text(doc_id, 40)} zonkhead blarg"
        for doc_id in range(300, 340)
    }
    duplicates = {400: clean[1], 401: clean[2].upper() + " mu"}
    contaminated = {500: f"{generate_text(500, 20)} {item} {generate_text(501, 20)}"}
    with_secret = {600: f'{generate_text(600, 20)} token = "{secret}"'}
    labels = [
        (doc_id, int(doc_id in toxic)) for doc_id in [*range(100), *range(300, 320)]
    ]
    texts = clean | toxic | duplicates | contaminated | with_secret
    result = corpus_pipeline.run(
        spark, write_test_inputs(spark, tmp_path, texts, labels, [(1, item)])
    )

    expected_texts = clean | {600: with_secret[600].replace(secret, "[SECRET]")}
    expected = [
        (doc_id, (text or "").encode(), len(text or ""), True, *EXTRA_COLUMNS)
        for doc_id, text in expected_texts.items()
    ]
    decoded = Tokenizer.read().decoded("token_ids")
    assert_rows_equal(
        result.select("doc_id", decoded, "n_chars", "decodes_to_text", *EXTRA_COLUMNS),
        expected,
    )


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    data_dir = write_test_inputs(spark, tmp_path, {}, [], [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == docs.dtypes for result in results[:-1])


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    stage_calls = []

    def run_first_stage(spark, docs, sf_dir):
        stage_calls.append("first")
        return docs.filter("doc_id > 1")

    def run_second_stage(spark, docs, sf_dir):
        stage_calls.append("second")
        should_succeed = (F.col("doc_id") < 3) | F.lit(stage_calls.count("second") > 1)
        return docs.select(
            F.when(should_succeed, F.upper("text")).otherwise(F.raise_error("gone"))
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", run_first_stage), ("second", run_second_stage)],
    )
    data_dir = write_test_inputs(spark, tmp_path, {1: "ba", 2: "ce", 3: "di"}, [], [])
    argv = ["--data", data_dir, "--output", f"{tmp_path}/out"]
    with pytest.raises(Exception, match="gone"):
        corpus_pipeline.main(argv, spark)
    for _ in range(2):
        corpus_pipeline.main(argv, spark)
    assert stage_calls == ["first", "second", "second"]
    assert_rows_equal(read_table(spark, f"{tmp_path}/out/second"), [("CE",), ("DI",)])
