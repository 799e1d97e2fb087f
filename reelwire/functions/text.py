"""Whitespace normalization and content-based deduplication keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus U+001C to U+001F. Spark's ``trim`` and ``\s`` cover only a subset.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITESPACE_CLASS = r"\p{IsWhite_Space}\x1C-\x1F"

# Length of the text prefix that is combined with the title to deduplicate articles.
CONTENT_KEY_CHARS = 200


def strip_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with one space. The regex skips single spaces."""
    return F.regexp_replace(
        text, f"[{_WHITESPACE_CLASS}](?:[{_WHITESPACE_CLASS}]++|(?<! ))", " "
    )


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(f"[^{_WHITESPACE_CLASS}]")


def content_key(
    title: Column, text: Column, max_chars: int | None = CONTENT_KEY_CHARS
) -> Column:
    """Concatenate the title and the first ``max_chars`` code points of the text (all if None)."""
    return F.concat_ws(
        "", title, text if max_chars is None else F.substring(text, 1, max_chars)
    )


def content_hash(
    title: Column, text: Column, max_chars: int | None = CONTENT_KEY_CHARS
) -> Column:
    """Return the SHA-256 hex digest of ``content_key``."""
    return F.sha2(content_key(title, text, max_chars), 256)


def words(text: Column) -> Column:
    """Tokenize text into lowercase words and sentence-ending punctuation, preserving order."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(r"\p{javaLetterOrDigit}++|[.!?;]"), 0
    )
