"""Sentiment scoring with a pluggable scorer."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.functions.arrays import bind_once
from reelwire.functions.text import is_blank, words

SCORE_COLUMN = "sentiment_score"
NEUTRAL_SCORE = 0.5

# A scorer takes a DataFrame and the name of a non-null text column, and adds SCORE_COLUMN.
Scorer = Callable[[DataFrame, str], DataFrame]

# Business news lexicon for the built-in scorer.
POSITIVE_WORDS = """
    advance advanced approved beat beats boost boosted climbed doubled doubles expanded expands
    gain gained gains grew growth improve improved improves jumped lifted lifts optimistic
    outperformed praised profit profitable profits raised raises rallied rallies rally rebound
    record recovered recovery repaid rose soared strong stronger success surge surged upgrade
    upgraded welcomed win wins won
""".split()
NEGATIVE_WORDS = """
    angry bankrupt bankruptcy collapse collapsed crisis cut cuts default defaulted delayed delays
    downgrade downgraded drop dropped failed failure fell fined fraud halted halts lawsuit layoffs
    loses loss losses lost missed misses penalty plunge plunged probe recall recalls shrank shrink
    shut slips slowdown slump slumped warned warning warns weak weaker
""".split()
NEGATIONS = ["no", "not", "never", "without"]
NEGATION_WINDOW = 3


def expression_scorer(score_fn: Callable[[Column], Column]) -> Scorer:
    """Create a scorer from a column expression or a pandas UDF."""
    return lambda rows, text: rows.withColumn(SCORE_COLUMN, score_fn(F.col(text)))


def lexicon_score(text: Column) -> Column:
    """Return the smoothed fraction of lexicon matches that are positive; negation flips polarity."""

    def score_tokens(tokens: Column) -> Column:
        def get_polarity(word: Column, index: Column) -> Column:
            lookback = F.least(index, F.lit(NEGATION_WINDOW))
            negated = F.arrays_overlap(
                F.slice(tokens, index - lookback + 1, lookback), F.lit(NEGATIONS)
            )
            return F.when(word.isin(POSITIVE_WORDS), ~negated).when(
                word.isin(NEGATIVE_WORDS), negated
            )

        return bind_once(
            F.array_compact(F.transform(tokens, get_polarity)),
            lambda polarities: (F.size(F.array_remove(polarities, False)) + 1)
            / (F.size(polarities) + 2),
        )

    return bind_once(words(text), score_tokens)


lexicon_scorer = expression_scorer(lexicon_score)


def score_text(
    rows: DataFrame, scorer: Scorer = lexicon_scorer, text: str = "text"
) -> DataFrame:
    """Add ``sentiment_score``: the scorer's result for the full text, or neutral if it is blank.

    A score that is null, NaN or outside [0, 1] fails the job.
    """
    prepared = rows.drop(SCORE_COLUMN).withColumn("_text", F.coalesce(text, F.lit("")))
    score = F.col(SCORE_COLUMN).cast("double")
    error_message = F.format_string(
        "the scorer gave %s, which is not within [0, 1]", score
    )
    validated_score = (
        F.when(is_blank(F.col(text)), NEUTRAL_SCORE)
        .when(score.between(0, 1), score)
        .otherwise(F.raise_error(error_message))
    )
    return (
        scorer(prepared, "_text")
        .withColumn(SCORE_COLUMN, validated_score)
        .drop("_text")
    )


def score_articles(articles: DataFrame, scorer: Scorer = lexicon_scorer) -> DataFrame:
    """Return one score per article, deduplicating after scoring to avoid shuffling the text."""
    blank_flag = is_blank(F.col("text")).alias("is_blank")
    scored = score_text(articles, scorer).select(
        "article_id", "ticker", blank_flag, SCORE_COLUMN
    )
    return scored.dropDuplicates(["article_id", "ticker"])
