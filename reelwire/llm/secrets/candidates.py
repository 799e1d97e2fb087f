"""Extract candidate secrets and the features that distinguish them from false positives."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwire.functions.arrays import bind_once

CONTEXT_CHARS = 48

_TOKEN = "[A-Za-z0-9+/_-]"
_SECRET_NAMES = "passw(?:or)?d|passphrase|pwd|secret|token|key|credentials?|auth|bearer"
_ASSIGNMENT = r"""["']?\s{0,3}[=:]>?\s{0,3}["']?"""
_VALUE = r"""[^\s"',;=>][^\s"',;]{5,}+"""
# A newline, either literal or escaped inside a JSON string.
_LINE_END = r"(?:\r?\n|\\n)"
_TOKEN_START = rf"(?:(?<!{_TOKEN})(?!(?<=\\)n)|(?<=\\n))"
# Alternatives, in order: a PEM private key body, a value assigned to a name such as "password",
# a URL password, and a long token that is not a plain word. The first lookbehind in each is only
# a cheap prefilter that rejects most positions.
CANDIDATE_PATTERN = "|".join(
    [
        rf"(?<=[\nn])(?<=PRIVATE KEY-----{_LINE_END})[A-Za-z0-9+/=\\\s]+(?={_LINE_END} *-----END)",
        rf"""(?<=[=:>"']|[=:>\s]\s)(?<=(?i:{_SECRET_NAMES}){_ASSIGNMENT}){_VALUE}""",
        r"(?<=:)(?<=://[^\s/:@]{1,64}:)[^\s/@]{4,}+(?=@)",
        rf"{_TOKEN_START}(?={_TOKEN}{{16}})(?={_TOKEN}*?(?:[0-9]|[a-z][A-Z])){_TOKEN}++={{0,2}}",
    ]
)

_BENIGN_NAMES = r"commit|sha|md5|hash|checksum|digest|etag|integrity|version|order|id\b"
_EXAMPLE_WORDS = "example|sample|dummy|fake|placeholder|mock"
_EXAMPLE_PATHS = rf"test|spec|fixture|{_EXAMPLE_WORDS}"
_GENERATED_PATHS = r"lock|\.sum$|\.min\.|\.svg$|vendor/"
_SETTINGS_PATHS = r"\.env|conf|settings|secret|credential|\.ya?ml$|\.properties$"

# Words commonly found in identifiers and placeholders.
DICTIONARY = tuple("""
    abstract access account admin api app application args array auth base buffer builder cache
    change client code config connection context controller count create current data database
    default delete demo dummy element enter env error event example factory fake field file find
    from get handler header here http index input insert instance item key list load local manager
    message method model name new none null number object output param pass password path
    placeholder private process provider public read redacted replace request response result sample
    secret server service session set settings string system test the this todo token type update
    user value view with word write xxx your
    """.split())


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)


def _prefix_sums(values: Column) -> Column:
    """Return inclusive prefix sums, using block sums to avoid O(n^2) cost on long arrays."""

    def scan_blocks(values: Column) -> Column:
        width = F.sqrt(F.size(values)).cast("int") + 1
        block_sums = F.transform(
            F.sequence(F.lit(0), width),
            lambda n: _array_sum(F.slice(values, n * width + 1, width)),
        )

        def sum_through(index: Column, sums: Column) -> Column:
            full_blocks = (index / width).cast("int")
            remainder = F.slice(values, full_blocks * width + 1, index % width + 1)
            return _array_sum(F.slice(sums, 1, full_blocks)) + _array_sum(remainder)

        return bind_once(
            block_sums,
            lambda sums: F.transform(values, lambda _, i: sum_through(i, sums)),
        )

    return bind_once(values, scan_blocks)


def candidates(text: Column, path: Column) -> Column:
    """Return an array of ``(start, end, candidate, before, after, path)`` in text order.

    Offsets are in code points. ``before`` and ``after`` hold the surrounding context. Null text
    yields a null array.
    """

    def build_structs(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_struct(candidate: Column, index: Column) -> Column:
            before = F.concat_ws("", F.get(matches, index - 1), gaps[index])
            return F.struct(
                (ends[index] - F.length(candidate)).alias("start"),
                ends[index].alias("end"),
                candidate.alias("candidate"),
                F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
                path.cast("string").alias("path"),
            )

        return F.transform(matches, build_struct)

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda candidate, i: F.length(gaps[i]) + F.length(candidate)
        )
        return bind_once(
            _prefix_sums(lengths), lambda ends: build_structs(matches, gaps, ends)
        )

    def build_candidates(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, CANDIDATE_PATTERN))
        return bind_once(gaps, lambda gaps: locate_matches(matches, gaps))

    return bind_once(
        F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0), build_candidates
    )


def features(finding: Column, dictionary: Sequence[str]) -> Column:
    """Compute numeric features for ``(candidate, before, after, path)``; nulls count as empty."""
    value, before, after, path = (
        F.coalesce(finding[field], F.lit(""))
        for field in ("candidate", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))
    word_pattern = "|".join(
        re.escape(word) for word in sorted(dictionary, key=len, reverse=True)
    )

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    def has_match(text: Column, pattern: str) -> Column:
        return text.rlike(f"(?i){pattern}")

    char_ratios = [
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[^A-Za-z0-9]"),
        match_ratio("[0-9a-fA-F]"),
    ]
    transitions = [
        match_ratio("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        match_ratio("[a-z](?=[A-Z])"),
        match_ratio(r"(.)(?=\1)"),
        match_ratio("[/.](?=[A-Za-z])"),
    ]
    path_flags = [
        has_match(path, pattern)
        for pattern in (_EXAMPLE_PATHS, _GENERATED_PATHS, _SETTINGS_PATHS)
    ]
    context_flags = [
        has_match(before, rf"(?:{_SECRET_NAMES})(?: is)?\W{{0,8}}\z"),
        has_match(before, rf"(?:{_BENIGN_NAMES})\d*\W{{0,8}}\z"),
        has_match(before, r"://[^\s/]+:\z"),
        has_match(before, rf"{_ASSIGNMENT}\z"),
        has_match(before, rf"(?:{_EXAMPLE_WORDS})(?!\.\w)\W*\w*\W*\z")
        | has_match(after, rf"\A[^\w\n]*(?:{_EXAMPLE_WORDS})(?!\.\w)"),
    ]
    feature_cols = [
        length,
        match_ratio(f"(?i){word_pattern}"),
        *char_ratios,
        *transitions,
        *path_flags,
        *context_flags,
    ]
    return F.array(*[feature.cast("double") for feature in feature_cols])
