from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from reelwire.llm.token_files import TokenFormat, count_tokens, write_token_files
from tests.support.frames import assert_rows_equal, create_df


def count_file_tokens(spark, token_dir, *args):
    counts_df = count_tokens(spark, str(token_dir), *args)
    return counts_df.withColumn("file", F.substring_index("file", "/", -1))


@pytest.mark.parametrize(
    ("width", "block_tokens"), [(1, 1), (2, 7), (4, 64), (2, 10_000)]
)
def test_blockwise_counts_match_sequential_scan(spark, tmp_path, width, block_tokens):
    rng = Random(block_tokens)
    token_format = TokenFormat(1, width)
    expected = []
    for name in ("a.bin", "b c%20#.bin", "d.bin"):
        ids = []
        for doc_index in range(20):
            length = rng.choice([0, 1, 6, 7, 150]) + (doc_index == 19)
            terminated = doc_index < 19 or name != "d.bin"
            expected.append((name, doc_index, len(ids), length, terminated))
            # With multi-byte IDs, the separator's byte pattern also occurs across token boundaries.
            ids += rng.choices([0, 2, 256 ** (width - 1) + (width == 1)], k=length)
            ids += [token_format.separator] * terminated
        (tmp_path / name).write_bytes(np.array(ids, token_format.dtype).tobytes())
    assert_rows_equal(
        count_file_tokens(spark, tmp_path, token_format, block_tokens), expected
    )


def test_handles_empty_truncated_and_nested_files(spark, tmp_path):
    assert_rows_equal(count_file_tokens(spark, tmp_path), [])
    (tmp_path / "deeper").mkdir()
    # These files are intentionally malformed.
    contents = {
        "empty": b"",
        "half": b"\1",
        "cut": b"\1\0\x50\xc4\2\0\3",
        "deeper/one": b"\1\0",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    expected = [
        ("cut", 0, 0, 1, True),
        ("cut", 1, 2, 1, False),
        ("one", 0, 0, 1, False),
    ]
    assert_rows_equal(count_file_tokens(spark, tmp_path), expected)


def test_output_files_contain_only_token_ids(spark, tmp_path):
    tokens_df = create_df(
        spark, "token_ids array<int>", ([10, 65535, 0],), ([],), (None,), ([13],)
    )
    write_token_files(tokens_df.coalesce(1), str(tmp_path / "tokens"))
    (part_file,) = tmp_path.glob("tokens/part-*")
    assert list(np.fromfile(part_file, "<u2")) == [
        10,
        65535,
        0,
        50256,
        50256,
        50256,
        13,
        50256,
    ]
    counts_df = count_file_tokens(spark, tmp_path / "tokens").select(
        "document", "n_tokens"
    )
    assert_rows_equal(counts_df, enumerate([3, 0, 0, 1]))


@pytest.mark.parametrize("bad_id", [None, -1, 65536, 50256])
def test_rejects_invalid_token_ids(spark, tmp_path, bad_id):
    with pytest.raises(PythonException):
        write_token_files(
            create_df(spark, "token_ids array<int>", ([bad_id],)), f"{tmp_path}/tokens"
        )
