"""Tests for extracting archives and loading their files. The corrupt inputs are synthetic."""

import hashlib
import random

import pytest

from reelwire.queries import archives as queries
from reelwire.sources.tables import Table
from tests.support.odd_tables import make_zip_archive

MOVIE_LINE = b"1|Caf\xe9|||" + b"|0" * 19


def make_valid_archive(ratings: bytes = b"1\t1\t5\t9", folder: str = "export") -> bytes:
    files = {"u.user": b"1|30|F|NA|00123", "u.data": ratings, "u.item": MOVIE_LINE}
    return make_zip_archive(
        *[(f"{folder}/{name}", content) for name, content in files.items()]
    )


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_corrupt_input_warns_by_default_and_raises_in_strict_mode(
    spark, odd_dir, caplog
):
    queries.scan_ratings(spark, odd_dir)
    assert "3 corrupt archives" in caplog.text and "1 malformed lines" in caplog.text
    with pytest.raises(ValueError, match="corrupt archive"):
        queries.expand_archives(spark, odd_dir, strict=True)
