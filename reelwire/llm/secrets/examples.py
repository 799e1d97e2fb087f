"""Synthetic labelled findings to bootstrap the scanner before reviewed findings are available.

All values are generated from hashes of row ids. They mimic credentials as well as common false
positives: identifiers, digests and placeholders.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.functions.arrays import literal_array
from reelwire.llm.secrets.candidates import DICTIONARY
from reelwire.schemas import STRING
from reelwire.scratch import materialize

# Context that precedes a candidate value.
_SECRET_CONTEXTS = (
    'token = "',
    'TOKEN = "',
    "api_key: ",
    "SECRET_KEY=",
    '"password": "',
    "password = '",
    "Authorization: Bearer ",
    "the key is ",
    "client_secret=",
)
_URL_CONTEXTS = ("postgres://app:", "https://deploy:")
_BENIGN_CONTEXTS = (
    "commit ",
    "sha256: ",
    'checksum = "',
    '"id": "',
    "request_id=",
    'ETag: "',
    "md5 ",
    "order ",
)
_EXAMPLE_CONTEXTS = ('example token = "', "dummy_secret: ", "fake_api_key=")
_PROSE_CONTEXTS = ("", "see ", "\n", "(", '"', "name = ")

_GENERIC_PATHS = (
    None,
    None,
    "",
    "crawl",
    "notes/2021.txt",
    "src/app/main.py",
    "README.md",
    ".env",
)
_GENERIC_PATHS += ("config/production.yaml", "docs/setup.html")
_BENIGN_PATHS = (
    "tests/fixtures/keys.json",
    "package-lock.json",
    "examples/client.py",
    "go.sum",
)

# Token prefixes used by well-known services.
_TOKEN_PREFIXES = ("ghp_", "glpat-", "xoxb-", "sk_live_", "sk-", "AIza", "npm_", "eyJ")
_UUID_GROUPS = "(.{8})(.{4})(.{4})(.{4})(.{12}).*"

# Each case is (is_secret, value formats, preceding contexts, paths).
_CASES = (
    (
        True,
        ("hex", "upper_hex", "base64", "prefixed", "upper", "uuid"),
        _SECRET_CONTEXTS,
        _GENERIC_PATHS,
    ),
    (True, ("hex", "upper_hex", "password"), _SECRET_CONTEXTS, _GENERIC_PATHS),
    (True, ("password", "base64", "hex"), _URL_CONTEXTS, _GENERIC_PATHS),
    (True, ("prefixed", "upper", "base64"), _PROSE_CONTEXTS, _GENERIC_PATHS),
    (
        False,
        ("hex", "upper_hex", "uuid", "digits", "base64"),
        _BENIGN_CONTEXTS,
        _GENERIC_PATHS,
    ),
    (
        False,
        ("hex", "uuid", "digits", "identifier", "path", "word"),
        _PROSE_CONTEXTS,
        _GENERIC_PATHS,
    ),
    (
        False,
        ("placeholder", "variable", "identifier", "mask"),
        _SECRET_CONTEXTS + _URL_CONTEXTS,
        _GENERIC_PATHS,
    ),
    (
        False,
        ("hex", "base64", "password", "prefixed"),
        _EXAMPLE_CONTEXTS,
        _GENERIC_PATHS + _BENIGN_PATHS,
    ),
    (
        False,
        ("hex", "base64", "identifier"),
        _PROSE_CONTEXTS + _BENIGN_CONTEXTS,
        _BENIGN_PATHS,
    ),
)


def _seeded_int(salt: str, upper_bound: int | Column) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(upper_bound)).cast("int")


def _seeded_choice(salt: str, options: Sequence[str | None]) -> Column:
    return literal_array(list(options), STRING)[_seeded_int(salt, len(options))]


def _build_value_formats() -> dict[str, Column]:
    def truncate(text: Column, min_length: int, max_length: int) -> Column:
        return F.left(
            text, min_length + _seeded_int("length", max_length - min_length + 1)
        )

    hex_digest = F.sha2(F.col("id").cast("string"), 512)
    base64 = F.base64(F.unhex(F.left(hex_digest, F.lit(108))))
    alnum = F.translate(base64, "+/", "")
    digits = F.translate(hex_digest, "abcdef", "")
    words = [_seeded_choice(f"word {i}", DICTIONARY) for i in range(4)]
    letters = F.lower(F.translate(alnum, "0123456789", ""))
    return {
        "hex": F.left(hex_digest, 24 + 8 * _seeded_int("length", 6)),
        "upper_hex": F.upper(F.left(hex_digest, 24 + 8 * _seeded_int("length", 6))),
        "base64": truncate(base64, 24, 64),
        "prefixed": F.concat(
            _seeded_choice("prefix", _TOKEN_PREFIXES), truncate(alnum, 20, 48)
        ),
        "upper": F.concat(F.lit("AKIA"), F.upper(truncate(alnum, 16, 16))),
        "uuid": F.regexp_replace(hex_digest, _UUID_GROUPS, "$1-$2-$3-$4-$5"),
        "password": F.translate(truncate(base64, 8, 20), "+/QZ", "!#%*"),
        "digits": truncate(digits, 16, 24),
        "identifier": F.concat(
            words[0], *map(F.initcap, words[1:]), truncate(digits, 0, 2)
        ),
        "path": F.concat_ws(
            "/", words[0], truncate(letters, 2, 9), words[1], truncate(digits, 2, 8)
        ),
        "word": F.concat(
            truncate(letters, 12, 24), F.initcap(F.right(letters, F.lit(6)))
        ),
        "placeholder": F.concat_ws("_", F.lit("your"), *words[:2], F.lit("here")),
        "variable": F.format_string("${%s_%s}", *map(F.upper, words[:2])),
        "mask": F.repeat(_seeded_choice("mask", "x*X0"), 8 + _seeded_int("length", 32)),
    }


def generate_synthetic_findings(
    spark: SparkSession, count: int = 6_000, first: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``(candidate, before, after, path, is_secret)``.

    Rows are seeded by consecutive ids starting at ``first``.
    """
    labels, formats, contexts, paths = zip(*_CASES)

    def choose_by_case(salt: str, options: Sequence[Sequence[str | None]]) -> Column:
        return F.array(*[_seeded_choice(salt, choices) for choices in options])[
            F.col("case")
        ]

    value = F.lit(None)
    for name, value_expr in _build_value_formats().items():
        value = F.when(F.col("format") == name, value_expr).otherwise(value)
    before = F.concat(
        _seeded_choice("word before", DICTIONARY), F.lit(" and then "), "before"
    )
    after = F.concat(
        _seeded_choice("closing", ['" ', " ", "\n", ", ", "@"]), F.lit("and so on")
    )
    # Materialize: these expressions are too large to compile if inlined into a later aggregate.
    return materialize(
        spark.range(first, first + count, numPartitions=1)
        .withColumn("case", _seeded_int("case", len(_CASES)))
        .withColumns(
            {
                "format": choose_by_case("format", formats),
                "before": choose_by_case("before", contexts),
            }
        )
        .select(
            value.alias("candidate"),
            before.alias("before"),
            after.alias("after"),
            choose_by_case("path", paths).alias("path"),
            F.lit(list(labels))[F.col("case")].alias("is_secret"),
        )
    )
