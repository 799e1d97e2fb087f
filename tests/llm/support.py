"""Helpers for building small test corpora."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import create_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()


def documents(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", *enumerate(texts))


def generate_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(Random(seed), num_words))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal columns, each set to its own name."""
    return df.withColumns({name: F.lit(name) for name in names})
