"""Generate synthetic training data for a corpus that has no labelled spans.

Synthetic PII in many formats and hard negatives that resemble it are inserted into passages of the
corpus, so the tagger learns the formats in the kind of text it will see at inference time.
"""

import re
import string
from collections.abc import Callable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelwire.llm.common.batches import sanitize_text
from reelwire.llm.common.frames import bounded_sample
from reelwire.llm.pii.patterns import luhn_remainder
from reelwire.llm.pii.tagger import TRAINING_WINDOW
from reelwire.operators.frames import create_literal_df
from reelwire.schemas import INT, STRING, schema

LABELLED_SCHEMA = schema(
    text=STRING, spans=ArrayType(schema(kind=STRING, start=INT, end=INT))
)

# Templates by kind, with hard negatives under None. Placeholders: D is a digit, H a hexadecimal
# digit, B a number below 256, W a word and T a top-level domain.
VALUE_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.DD@WD.W.T",
        "W_WD@W-W.T",
        "W [at] W [dot] T",
        "W.W [at] W.T",
        "W[at]W[dot]T",
        "W(at)W.T",
        "W (at) W (dot) T",
        "W.W at W dot T",
        "W @ W.T",
    ),
    "ip": (
        "B.B.B.B",
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "HHHH:HHH:HHHH:H:HH:HHHH:HHH:HHHH",
        "HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
        "HHHH:HHH::HHHH:HH",
    ),
    "card": (
        "DDDDDDDDDDDDDDDD",
        "DDDD DDDD DDDD DDDD",
        "DDDD-DDDD-DDDD-DDDD",
        "DDDD.DDDD.DDDD.DDDD",
        "DDDD/DDDD/DDDD/DDDD",
        "DDDD - DDDD - DDDD - DDDD",
        "DDDD DDDDDD DDDDD",
    ),
    "phone": (
        "+D (DDD) DDD-DDDD",
        "+DD DD DDDD DDDD",
        "+DDDDDDDDDDD",
        "(DDD) DDD-DDDD",
        "(DDD) DDD DDDD",
        "DDD-DDD-DDDD",
        "DDD.DDD.DDDD",
        "D-DDD-DDD-DDDD",
        "0DD DDDD DDDD",
        "0D DD DD DD DD",
        "0DDD/DDDDDDD",
    ),
    None: (
        "DDDD-DD-DD",
        "DDDD-DD-DD DD:DD:DD",
        "DD.DD.DDDD",
        "DD/DD/DDDD",
        "DDDD-DDDD",
        "(DDDD)",
        "B",
        "B B",
        "DDDDD",
        "DDDDDDDDDD",
        "D.D.",
        "vD.DD.D",
        "$D,DDD,DDD.DD",
        "+D.D%",
        "DD.DDDD, -DD.DDDD",
        "DDD-D-DD-DDDDDD-D",
        "@W",
        "W.T",
        "https://W.T/W/DDDD",
        'W = "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH"',
        "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
        "W at W",
        "[W] (W)",
    ),
}
_CONTEXT_TEMPLATES = ("_", "_", "_", "_", "_.", "_,", "_!!", "_;", "<_>", '"_"')
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")


def _generate_word(rng: Random, alphabet: str = string.ascii_lowercase) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(2, 9)))


def generate_value(kind: str | None, rng: Random, words: list[str]) -> str:
    """Generate a value of the given kind, or a hard negative if ``kind`` is None.

    Its words are either random strings or sampled from ``words``.
    """
    generators: dict[str, Callable[[], str]] = {
        "D": lambda: rng.choice(string.digits),
        "H": lambda: f"{rng.randrange(16):x}",
        "B": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "W": lambda: rng.choice([*rng.sample(words, bool(words)), _generate_word(rng)]),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }
    template = rng.choice(VALUE_TEMPLATES[kind])
    value = "".join(
        generators[char]() if char in generators else char for char in template
    )
    if kind == "card":
        digits = [*filter(str.isdigit, value[:-1]), "0"]
        return value[:-1] + str(-luhn_remainder(digits) % 10)
    return value


def _generate_example(passage: str, rng: Random) -> tuple[str, list[dict]]:
    """Insert synthetic values between the passage's words, padding with random words if needed."""
    tokens = passage.split(" ")[::-1]
    words = [token for token in tokens if token.isalpha() and len(token) <= 12]
    alphabet = rng.choice(
        [string.ascii_lowercase, string.ascii_letters + string.punctuation]
    )
    text, spans = "", []
    while len(text) < TRAINING_WINDOW:
        if rng.random() < 0.15:
            kind = rng.choice([*VALUE_TEMPLATES, None])
            value = generate_value(kind, rng, words)
            prefix, _, suffix = rng.choice(_CONTEXT_TEMPLATES).partition("_")
            start = len(text + prefix)
            text += prefix + value + suffix
            if kind:
                spans.append({"kind": kind, "start": start, "end": start + len(value)})
            if rng.random() < 0.05:
                break
            text += rng.choice("    \n")
        text += (tokens.pop() if tokens else _generate_word(rng, alphabet)) + " "
    return text[:TRAINING_WINDOW], spans


def generate_examples(docs: DataFrame, count: int = 12_000, seed: int = 0) -> DataFrame:
    """Generate ``count`` short ``(text, spans)`` rows. A span may extend past the end of its text.

    At most ``count`` passages are collected to the driver. Those containing a digit or an ``@``
    are skipped, as they could contain unlabelled PII.
    """
    text = sanitize_text("text")
    start = 1 + F.pmod(
        F.xxhash64(text), F.greatest(F.length(text) - TRAINING_WINDOW, F.lit(1))
    )
    excerpts = docs.select(F.substring(text, start, TRAINING_WINDOW).alias("cut"))
    sampled_rows = bounded_sample(excerpts, count * 9 // 10).collect()
    passages = [
        excerpt for (excerpt,) in sampled_rows if not re.search(r"[\d@]", excerpt)
    ]
    passages += [""] * (1 + len(passages) // 9)
    rng = Random(seed)
    rows = [_generate_example(passages[i % len(passages)], rng) for i in range(count)]
    return create_literal_df(docs.sparkSession, rows, LABELLED_SCHEMA)
