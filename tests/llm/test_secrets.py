"""All credentials in this file are synthetic test data."""

import base64
import hashlib
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from reelwire.llm import queries
from reelwire.llm.secrets.examples import generate_synthetic_findings
from reelwire.llm.secrets.scanner import ForestSettings, SecretScanner
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    records,
)

HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
ALPHANUMERIC_TOKEN = base64.b64encode(
    hashlib.sha256(b"made up").digest(), b"ab"
).decode()[:36]
FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)

SECRET_CASES = [
    ('ba token = "{}" ce', HEX_TOKEN),
    ('BA!! TOKEN = "{}"!! CE', HEX_TOKEN.upper()),
    ("export SERVICE_API_KEY={}\n", ALPHANUMERIC_TOKEN),
    ("😀 use {} for the upload", "ghp_" + ALPHANUMERIC_TOKEN),
    ('{{"password": "{}"}}', "k7!Rq2#vX9w"),
    ("mysql://shop:{}@db.example.com/orders", "p4Zq8Lr2Vx"),
]
NON_SECRET_CASES = [
    f"fixed in commit {HEX_TOKEN}",
    f'checksum = "{HEX_TOKEN}"',
    'password = "your_password_here"',
    "token: ${ACCESS_TOKEN}",
    'secret = "xxxxxxxxxxxxxxxxxxxx"',
    "call getDefaultConnectionFactory2 first",
    "see docs/api/v2/connection/settings",
    "paid with 4111111111111111 today",
    "Donaudampfschifffahrtsgesellschaft",
]


@pytest.fixture(scope="module")
def scanner(spark) -> SecretScanner:
    return SecretScanner.fit(generate_synthetic_findings(spark))


def test_locates_secrets_and_filters_false_positives(spark, scanner):
    texts = [template.format(value) for template, value in SECRET_CASES]
    docs = documents(spark, *texts, *NON_SECRET_CASES)
    expected = [
        (doc_id, text.index(value), text.index(value) + len(value))
        for doc_id, (text, (_, value)) in enumerate(zip(texts, SECRET_CASES))
    ]
    findings_df = scanner.scan(docs)
    assert_rows_equal(
        findings_df.where("is_secret").select("doc_id", "start", "end"), expected
    )
    assert findings_df.where("NOT is_secret").count() == len(NON_SECRET_CASES) - 1
    redacted = [template.format("[SECRET]") for template, _ in SECRET_CASES]
    assert_rows_equal(scanner.redact(docs), enumerate(redacted + NON_SECRET_CASES))


@pytest.mark.parametrize("line_end", ["\n", "\\n"])
def test_redacts_entire_private_key_including_short_last_line(spark, scanner, line_end):
    def format_pem(key_type: str, lines: list[str]) -> str:
        return line_end.join(
            [f"-----BEGIN {key_type}-----", *lines, f"-----END {key_type}-----"]
        )

    def generate_key_lines(size: int) -> list[str]:
        return re.findall(
            ".{1,64}", base64.b64encode(Random(size).randbytes(size)).decode()
        )

    key_sizes = {"PRIVATE KEY": 51, "EC PRIVATE KEY": 121, "RSA PRIVATE KEY": 1206}
    docs = documents(
        spark,
        *[
            format_pem(key_type, generate_key_lines(size))
            for key_type, size in key_sizes.items()
        ],
    )
    assert_rows_equal(
        scanner.redact(docs),
        enumerate(format_pem(key_type, ["[SECRET]"]) for key_type in key_sizes),
    )


def test_forest_is_accurate_on_held_out_findings(spark, scanner):
    held_out = generate_synthetic_findings(spark, 1000, first=10**6).select(
        F.col("is_secret").alias("doc_id"),
        F.concat("before", "candidate", "after").alias("text"),
        "path",
    )
    is_correct = (F.col("doc_id") == F.col("is_secret")).cast("int")
    accuracy, count = (
        scanner.scan(held_out, F.col("path"))
        .agg(F.avg(is_correct), F.count("*"))
        .first()
    )
    assert accuracy >= 0.93 and count >= 750


def test_forest_learns_path_features_from_labelled_findings(spark):
    path_labels = {"tests/keys.py": False, "config/live.yaml": True}
    rows = [
        (HEX_TOKEN[n:] + "7", None, None, *path_label)
        for n in range(20)
        for path_label in path_labels.items()
    ]
    custom_scanner = SecretScanner.fit(
        create_df(spark, FINDINGS_SCHEMA, *rows, (HEX_TOKEN,)), ForestSettings(trees=15)
    )
    docs = create_df(
        spark,
        "doc_id string, text string",
        *[(path, HEX_TOKEN) for path in path_labels],
    )
    assert_rows_equal(
        custom_scanner.scan(docs, F.col("doc_id")).select("doc_id", "is_secret"),
        path_labels.items(),
    )


def test_untrained_scanner_treats_all_candidates_as_secrets(spark):
    untrained = SecretScanner.fit(create_df(spark, FINDINGS_SCHEMA))
    assert_rows_equal(
        untrained.redact(documents(spark, f"commit {HEX_TOKEN}")),
        [(0, "commit [SECRET]")],
    )


def test_handles_edge_case_rows(spark, scanner):
    line = f'é token = "{HEX_TOKEN}"\n'
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "a" * 300_000),
        (4, generate_text(1, 100_000)),
    ]
    rows = [*clean_rows, (None, line), (5, line * 3000), (6, line), (6, line)]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", *rows), "x", "score"
    )
    expected_starts = [
        (None, 11),
        (6, 11),
        (6, 11),
        *[(5, 11 + n * len(line)) for n in range(3000)],
    ]
    assert_rows_equal(scanner.scan(docs).select("doc_id", "start"), expected_starts)
    redacted = [
        (doc_id, text and text.replace(HEX_TOKEN, "[SECRET]"), "x", "score")
        for doc_id, text in rows
    ]
    assert_rows_equal(scanner.redact(docs), redacted)
    assert_rows_equal(scanner.redact(docs.limit(0)), [])


def test_query_finds_token_assignments_with_built_in_functions(spark, sample_dir):
    result = queries.secret_findings(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Exchange|UDF", get_executed_plan(result)
    )
    expected = [
        (doc["doc_id"], *match.span(1))
        for doc in records(sample_dir, "documents")
        for match in re.finditer('(?i)token = "([0-9a-f]{40})"', doc["text"])
    ]
    assert_rows_equal(result.select("doc_id", "start", "end"), expected)
