import hashlib
import os
from pathlib import Path
from random import Random

import pytest
import tiktoken
from pyspark.sql import functions as F

from reelwire.llm import queries
from reelwire.llm.bpe.editing import (
    EditableText,
    append_text,
    make_editable,
    replace_text,
)
from reelwire.llm.bpe.splitting import pretokenize
from reelwire.llm.bpe.tokenizer import SPLIT_PATTERN, Tokenizer
from reelwire.llm.bpe.vocabulary import Vocabulary
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    records,
    collect_rows,
)

TEXT_FRAGMENTS = [
    *"aab  \n\t'=-.é中😀\0\x1c\x85\xa009",
    "'ll",
    "'r",
    "the",
    "ing",
    "<|endoftext|>",
    "====",
]
# Two letters and a digit assigned after Unicode 16, plus a permanently unassigned code point.
TEXT_FRAGMENTS += "\u088f\U000323b0\U00011de0\uffff"


def build_reference_encoder(tokenizer: Tokenizer, pattern: str = SPLIT_PATTERN):
    ranks = tokenizer.vocabulary.ranks
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def generate_edge_case_text(rng: Random, max_fragments: int) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.read()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_incremental_encoding_matches_tiktoken_for_every_prefix(name):
    tokenizer = Tokenizer.read(Path(os.environ["TOKENIZER_DIR"]) / name)
    encode = build_reference_encoder(tokenizer, "(?s).+")
    vocabulary = tokenizer.vocabulary
    rng = Random(1)
    repetitive_texts = [
        fragment * 140 for fragment in ("a", " ", "=", "-", "0", "ab", ".", "\n", "ÃÂ")
    ]
    for text in repetitive_texts + [
        generate_edge_case_text(rng, 30) for _ in range(500)
    ]:
        last_tokens: list[int] = []
        for end in range(len(text) + 1):
            vocabulary.extend(last_tokens, text[:end].encode())
            assert vocabulary.encoding(last_tokens) == encode(text[:end])


@pytest.mark.parametrize("characters", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(characters, tokenizer):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ids = build_reference_encoder(tokenizer, characters)(all_chars)
    expected = b"".join(map(tokenizer.vocabulary.tokens.get, ids)).decode()
    assert set(pretokenize(characters, all_chars)) ^ set(expected) == set()


def test_rejects_invalid_bpe_vocabularies():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    for ranks in ({b"a": 0}, single_bytes | {b"abc": 256}):
        with pytest.raises(ValueError):
            Vocabulary(ranks)


def test_round_trip_handles_edge_case_texts(spark, tokenizer):
    rng = Random(2)
    encode = build_reference_encoder(tokenizer)
    texts = [None, "", "x", "x", "a" * 50_000, generate_text(1, 300_000)]
    texts += [generate_edge_case_text(rng, 60) for _ in range(1000)]
    docs = with_conflicting_columns(documents(spark, *texts), "token_ids", "ids")
    result = tokenizer.round_trip(docs).select(
        "doc_id", "ids", "token_ids", "n_tokens", "decoded"
    )
    expected = [
        (
            doc_id,
            "ids",
            encode(text or ""),
            len(encode(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(result, expected)
    assert_rows_equal(tokenizer.round_trip(docs.limit(0)), [])


def test_decoding_handles_empty_null_and_invalid_ids(spark, tokenizer):
    ids_df = create_df(
        spark, "ids array<int>", *zip([[64, 65], [], None, [64, None], [-1], [50256]])
    )
    assert collect_rows(ids_df.select(tokenizer.decoded("ids"))) == [
        (b"ab",),
        (b"",),
        *[(None,)] * 4,
    ]


def test_incremental_edits_match_full_reencoding(tokenizer):
    rng = Random(3)
    encode = build_reference_encoder(tokenizer)
    for _ in range(300):
        edited, text = EditableText("", [], []), ""
        for _ in range(20):
            start = rng.randint(0, len(text))
            end = start + rng.choice([0, 0, 1, 5])
            replacement = generate_edge_case_text(rng, 5)
            edited = edited.replaced(tokenizer, start, end, replacement)
            text = text[:start] + replacement + text[end:]
            assert edited == EditableText("", [], []).replaced(tokenizer, 0, 0, text)
            assert tokenizer.vocabulary.encoding(edited.last_tokens) == encode(text)


def test_edit_reencodes_only_nearby_bytes(tokenizer, monkeypatch):
    original = EditableText("", [], []).replaced(
        tokenizer, 0, 0, generate_text(4, 5000)
    )
    extend = tokenizer.vocabulary.extend
    new_byte_counts = []

    def extend_spy(last_tokens: list[int], piece: bytes) -> None:
        new_byte_counts.append(len(piece) - len(last_tokens))
        extend(last_tokens, piece)

    monkeypatch.setattr(tokenizer.vocabulary, "extend", extend_spy)
    original.replaced(tokenizer, 10_000, 10_003, "new")
    assert 0 < sum(new_byte_counts) < 20


def test_dataframe_edits_update_text_and_token_ids(spark, tokenizer):
    encode = build_reference_encoder(tokenizer)
    docs = make_editable(documents(spark, "we'r going", None, "é"), tokenizer)
    docs = replace_text(docs, tokenizer, F.lit(4), F.lit(4), F.lit("e"))
    docs = append_text(docs, tokenizer, F.when(F.col("doc_id") < 2, "s on"))
    expected = [(text, encode(text)) for text in ("we're goings on", "es on", "ée")]
    assert_rows_equal(docs.select("text", "token_ids"), expected)


def test_token_digests_match_tiktoken_in_single_pass(spark, sample_dir, tokenizer):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    encode = build_reference_encoder(tokenizer)
    for doc in records(sample_dir, "documents"):
        ids = list(map(str, encode(doc["text"])))
        expected.append(
            (doc["doc_id"], len(ids), digest(" ".join(ids)), digest(doc["text"]))
        )
    result = queries.token_digests(spark, sample_dir)
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result)
    assert_rows_equal(result, expected)
