"""Regex patterns for PII in standard formats, and validation checks that apply to any format."""

import ipaddress
import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind avoids retrying the match at every position in a long run of digits.
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGIT_RE = re.compile("[0-9]")
_EMAIL_SHAPE_RE = re.compile(r"(?>.+?(?:@|\Wat\W)).+?(?:\.|\Wdot\W).", re.IGNORECASE)

Span = tuple[str, int, int]


def luhn_remainder(digits: list[str]) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    weighted = (
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def _is_ip(value: str) -> bool:
    if ":" in value:
        try:
            return bool(ipaddress.IPv6Address(value))
        except ValueError:
            return False
    octets = [octet.lstrip("0").zfill(3) for octet in re.findall("[0-9]+", value)]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def is_plausible(kind: str, value: str) -> bool:
    """Return whether the value passes validation for its kind. Unknown kinds always pass."""
    if kind == "email":
        return bool(_EMAIL_SHAPE_RE.match(value))
    if kind == "ip":
        return _is_ip(value)
    digits = _DIGIT_RE.findall(value)
    if kind == "card":
        return 13 <= len(digits) <= 19 and not luhn_remainder(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Anchoring on the ``@`` keeps the scan linear on long runs of letters."""
    cursor = 0
    for domain in _DOMAIN_RE.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield "email", start, cursor


def find_pattern_spans(text: str) -> list[Span]:
    """Return ``(kind, start, end)`` for each pattern match that passes validation.

    Within each kind, matches are leftmost and non-overlapping.
    """
    spans = list(_find_emails(text))
    if _DIGIT_RE.search(text):
        for kind, pattern in _NUMERIC_PATTERNS.items():
            matches = pattern.finditer(text)
            spans += [
                (kind, *match.span())
                for match in matches
                if is_plausible(kind, match[0])
            ]
    return spans
