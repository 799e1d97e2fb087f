"""All addresses and numbers in this file are synthetic test data."""

import hashlib
import itertools
import re
from random import Random

import numpy as np
import pytest

from reelwire.llm import queries
from reelwire.llm.pii import crf, lstm
from reelwire.llm.pii.detection import detect_pii, redact_pii
from reelwire.llm.pii.examples import LABELLED_SCHEMA, generate_value, generate_examples
from reelwire.llm.pii.patterns import KINDS, find_pattern_spans
from reelwire.llm.pii.tagger import CORE, Tagger, TaggerSettings, loss_gradients
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support.frames import assert_rows_equal, create_df, records, collect_rows


def passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark) -> Tagger:
    return Tagger.fit(
        generate_examples(
            documents(spark, *[generate_text(n, 40) for n in range(2000)])
        )
    )


def test_patterns_match_reference_regexes():
    rng = Random(1)
    parts = [
        *"@.+- ()aZ_%é0159",
        "255",
        "256",
        "0001",
        "a@b.c",
        "1.2.3",
        "4111111111111111",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 24)))
        assert find_pattern_spans(text) == find_reference_spans(text), text


@pytest.mark.parametrize("unit", ["a", "1", "a@", "1 ", "+1", "1.", "@a."])
def test_patterns_run_in_linear_time_on_repetitive_input(unit):
    text = unit * 200_000 + " x@example.org"
    assert ("email", len(text) - 13, len(text)) in find_pattern_spans(text)


def score_path(path: tuple, scores: np.ndarray, transitions: np.ndarray) -> float:
    return scores[range(len(path)), path].sum() + transitions[path[:-1], path[1:]].sum()


def test_gradients_match_finite_differences_of_brute_force_loss():
    rng = np.random.default_rng(2)
    weights = {
        k: v.astype(float) for k, v in lstm.init_weights(4, 2, 3, 3, rng).items()
    }
    weights["transitions"] = rng.normal(size=(3, 3))
    symbols = rng.integers(4, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))

    def compute_loss() -> float:
        total = 0.0
        for scores, true_tags in zip(
            lstm.tag_scores(weights, symbols).transpose(2, 0, 1), tags.T
        ):
            for transitions in (weights["transitions"], np.zeros((3, 3))):
                paths = itertools.product(range(3), repeat=4)
                total += np.logaddexp.reduce(
                    [score_path(p, scores, transitions) for p in paths]
                )
                total -= score_path(tuple(true_tags), scores, transitions)
        return total

    for name, gradient in loss_gradients(weights, symbols, tags).items():
        for _ in range(4):
            delta = rng.normal(size=gradient.shape) * 1e-7
            base_loss = compute_loss()
            weights[name] += delta
            assert compute_loss() - base_loss == pytest.approx(
                (gradient * delta).sum(), rel=1e-3
            )
            weights[name] -= delta


def test_viterbi_pruning_preserves_best_path():
    rng = np.random.default_rng(3)
    for _ in range(40):
        transitions, scores = rng.normal(size=(3, 3)), rng.normal(size=(8, 3)) * 3
        scores[:, 0] += 2
        paths = [(0, *inner, 0) for inner in itertools.product(range(3), repeat=6)]
        best_path = max(paths, key=lambda path: score_path(path, scores, transitions))

        is_candidate = (scores + crf.dominance_margins(transitions))[:, 1:].max(
            axis=1
        ) > scores[:, 0]
        positions = 1 + np.flatnonzero(is_candidate[1:-1])
        decoded_path = np.zeros(8, int)
        decoded_path[positions] = crf.viterbi_decode(
            positions, scores[positions], transitions
        )
        assert tuple(decoded_path) == best_path


def test_tagger_finds_held_out_values_in_long_texts(tagger):
    rng, texts, expected = Random(4), [], set()
    for doc_id in range(100):
        text = ""
        for kind in rng.choices([*KINDS, None], k=8):
            text += generate_text(rng.randrange(10**6, 10**9), rng.randint(1, 60)) + " "
            value = generate_value(kind, rng, [])
            expected |= (
                {(doc_id, kind, len(text), len(text + value))} if kind else set()
            )
            text += value + " "
        texts.append(text)
    predicted = {
        (doc_id, *span)
        for doc_id, spans in enumerate(tagger.spans(texts))
        for span in spans
    }
    assert len(predicted & expected) >= 0.9 * len(expected)
    assert len(predicted & expected) >= 0.85 * len(predicted)


def test_tagger_finds_spans_across_window_boundaries(tagger):
    value = "(415) 555-0132"
    filler = generate_text(5, 200)
    starts = range(CORE - 20, CORE + 5)
    texts = [f"{filler[: start - 1]} {value} {filler}" for start in starts]
    assert tagger.spans(texts) == [
        [("phone", start, start + len(value))] for start in starts
    ]


def test_detection_combines_tagger_spans_with_pattern_matches(spark, tagger):
    text = "😀 kilo ann@example.org bace ann [at] example [dot] org fogu 4111.1111.1111.1111 ha"
    invalid_card_text = "kilo 4111.1111.1111.1112 ha"
    long_text = generate_text(6, 100_000) + " 192.0.2.7"
    docs = documents(spark, text, text, invalid_card_text, None, "", long_text)
    actual = docs.select(detect_pii("text", tagger)).collect()
    expected = [
        ("email", 7, 22, False),
        ("email", 28, 54, True),
        ("card", 60, 79, True),
    ]
    trailing_spans = [("ip", len(long_text) - 9, len(long_text), False)]
    assert [spans for (spans,) in actual] == [
        expected,
        expected,
        [],
        [],
        [],
        trailing_spans,
    ]


def test_redaction_merges_overlaps_and_preserves_other_columns(spark, tagger):
    docs = with_conflicting_columns(
        documents(spark, "ha root@192.0.2.7 ki", None, "ha ki"), "spans"
    )
    expected = [(0, "ha [EMAIL] ki", "spans"), (1, "", "spans"), (2, "ha ki", "spans")]
    assert_rows_equal(redact_pii(docs, tagger), expected)
    assert_rows_equal(redact_pii(docs.limit(0), tagger), [])


def test_tagger_learns_custom_entity_type(spark):
    rows = [
        (None, None),
        ("", []),
        ("ha", [None, {"kind": None, "start": 0, "end": 1}]),
    ]
    for i in range(300):
        prefix = generate_text(i, i % 30) + " "
        span = {"kind": "badge", "start": len(prefix), "end": len(prefix) + 6}
        rows.append((f"{prefix}#{i:05} {generate_text(-i, 9)}", [span]))
    badge_tagger = Tagger.fit(
        create_df(spark, LABELLED_SCHEMA, *rows), TaggerSettings(steps=60)
    )
    assert badge_tagger.spans(["kilo #77123 mu", ""]) == [[("badge", 5, 11)], []]


def test_tagger_without_training_data_returns_no_spans(spark):
    assert Tagger.fit(create_df(spark, LABELLED_SCHEMA)).spans(["ann@example.org"]) == [
        []
    ]
    assert generate_examples(documents(spark), count=5).count() == 5


def test_query_returns_all_pattern_matches_without_false_positives(spark, sample_dir):
    result = {
        row[0]: row[1:]
        for row in collect_rows(queries.personal_data_spans(spark, sample_dir))
    }
    for doc in records(sample_dir, "documents"):
        spans = find_reference_spans(doc["text"])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert result.pop(doc["doc_id"]) == (*counts, digest, serialized_spans, 0)
    assert not result
