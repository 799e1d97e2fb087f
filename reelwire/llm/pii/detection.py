"""Detect and redact PII over the full text of each row, in one pass without a shuffle."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from reelwire.llm.common.batches import map_texts
from reelwire.llm.pii.patterns import KINDS, is_plausible, find_pattern_spans
from reelwire.llm.pii.tagger import Tagger

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "learned": pa.bool_()}
)
_SPANS_DDL = "array<struct<kind: string, start: int, end: int, learned: boolean>>"
_SLICE_BYTES = 1 << 20

DetectedSpan = tuple[str, int, int, bool]


def _detect_spans(texts: list[str], tagger: Tagger) -> list[list[DetectedSpan]]:
    kind_order, results = [*KINDS, *tagger.kinds], []
    for text, predicted_spans in zip(texts, tagger.spans(texts)):
        spans = [(*span, False) for span in find_pattern_spans(text)]
        covered = bytearray(len(text))
        for _, start, end, _ in spans:
            covered[start:end] = b"\1" * (end - start)
        spans += [
            (kind, start, end, True)
            for kind, start, end in predicted_spans
            if 1 not in covered[start:end] and is_plausible(kind, text[start:end])
        ]
        results.append(
            sorted(spans, key=lambda span: (kind_order.index(span[0]), span[1]))
        )
    return results


def detect_pii(text: str | Column, tagger: Tagger) -> Column:
    """Return an array of ``(kind, start, end, learned)``, sorted in ``KINDS`` order, then by start.

    Offsets are in code points, and the end is exclusive. All pattern matches are included. A span
    predicted by the tagger is added if it overlaps none of them and passes validation for its
    kind, such as a check digit test. A null or empty text yields an empty array.
    """

    def detect_batch(texts: list[str]) -> pa.Array:
        return pa.array(_detect_spans(texts, tagger), pa.list_(_SPAN_TYPE))

    return map_texts(text, detect_batch, _SPANS_DDL, _SLICE_BYTES)


def _redact_spans(text: str, spans: list[DetectedSpan]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's kind. A null text becomes empty.
    """

    def redact_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            map(_redact_spans, texts, _detect_spans(texts, tagger)), pa.string()
        )

    return docs.withColumn(
        "text", map_texts("text", redact_batch, "string", _SLICE_BYTES)
    )
