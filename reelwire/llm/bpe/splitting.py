"""Pre-tokenization of text into independently encoded pieces, using Unicode 16 character classes.

Token ids must be stable across Unicode versions. tiktoken uses version 16, so letters and numbers
assigned in later versions must be treated as unassigned characters when splitting.
"""

import re
from collections.abc import Iterator

import regex

# The code points that became letters or numbers after Unicode 16.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_CLASS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
)
# Check a single range first so that most characters skip the expensive character class.
_NEWER_UNICODE_RE = re.compile(
    f"[{_NEWER_UNICODE_CLASS[0]}-{_NEWER_UNICODE_CLASS[-1]}](?<=[{_NEWER_UNICODE_CLASS}])"
)
_NONCHARACTER = "\uffff"


def iter_pieces(pattern: str, text: str, start: int) -> Iterator[str]:
    """Lazily yield the matches of ``pattern``, beginning at code point offset ``start``."""
    matches = regex.finditer(
        pattern, _NEWER_UNICODE_RE.sub(_NONCHARACTER, text), pos=start
    )
    return (text[match.start() : match.end()] for match in matches)


def pretokenize(pattern: str, text: str) -> list[str]:
    """Return all matches of ``pattern`` in ``text``."""
    if text.isascii() or not _NEWER_UNICODE_RE.search(text):
        return regex.findall(pattern, text)
    return list(iter_pieces(pattern, text, 0))
