"""The score store: one scored article per title, where the first writer wins."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelwire import scratch
from reelwire.functions.dates import instant_or_now
from reelwire.news.cleaning import deduplicate_articles, normalize
from reelwire.news.scoring import Scorer, lexicon_scorer, score_text
from reelwire.operators.frames import can_broadcast, repartition_if_small
from reelwire.operators.ranking import keep_first, add_global_row_number
from reelwire.schemas import INT, SENTIMENT_SCORES
from reelwire.sources.tables import Table

STORED_COLUMN_NAMES = {"text": "article_text", "url": "source_url"}

# Extra column in the data files: how many times the store had been rescored when a row was written.
GENERATION = "generation"
_STORED_SCHEMA = StructType([*SENTIMENT_SCORES, StructField(GENERATION, INT)])

# Engine-agnostic query for the current rows, where ``files`` reads ``<store>/v*/*.parquet``.
CURRENT_ROWS_SQL = f"""
SELECT {", ".join(SENTIMENT_SCORES.names)} FROM files
WHERE {GENERATION} = (SELECT max({GENERATION}) FROM files)
"""


def filter_storable(articles: DataFrame) -> DataFrame:
    """Keep articles with a non-null ticker and title. Empty titles are allowed."""
    return articles.filter(F.col("ticker").isNotNull() & F.col("title").isNotNull())


def deduplicate_by_title(articles: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first storable article for each exact title, regardless of ticker."""
    return keep_first(filter_storable(articles), ["title"], order_by)


def filter_new_articles(articles: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the articles whose title is not yet stored. Expects one article per title.

    If the incoming titles can be broadcast, a large store is scanned but not shuffled.
    """
    stored_titles = stored.select("title")
    incoming_titles = articles.select("title")
    if not can_broadcast(stored_titles) and can_broadcast(incoming_titles):
        stored_titles = stored_titles.join(
            F.broadcast(incoming_titles), "title", "left_semi"
        )
    return articles.join(stored_titles, "title", "left_anti")


def get_max_id(stored: DataFrame) -> int:
    """Return the highest stored id, or 0 if none is positive. New ids must exceed it."""
    return max(0, stored.agg(F.max("id")).head()[0] or 0)


def limit_by_id(stored: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the ``limit`` rows with the lowest ids, or all rows if ``limit`` is None."""
    return stored if limit is None else stored.orderBy("id").limit(limit)


def mark_new(stored: DataFrame, previous: DataFrame) -> DataFrame:
    """Add an ``is_new`` flag for rows inserted since the ``previous`` snapshot of the store."""
    return stored.withColumn("is_new", F.col("id") > get_max_id(previous))


def build_new_entries(
    articles: DataFrame,
    order_by: Sequence[str],
    stored: DataFrame,
    text_source: DataFrame | None = None,
) -> DataFrame:
    """Build the rows to insert into ``stored``, with consecutive ids ordered by ``order_by``.

    New titles are selected and numbered without their texts, which are then joined back once.
    Texts come from ``text_source`` if given: a superset of ``articles`` that is cheaper to read.
    """
    sort_key = F.struct(*order_by).alias("_turn")
    candidates = deduplicate_by_title(
        articles.select("ticker", "title", sort_key), ["_turn"]
    ).drop("ticker")
    numbered, count = add_global_row_number(
        filter_new_articles(candidates, stored), ["_turn"], "id"
    )

    columns = dict.fromkeys([*order_by, "ticker", "title", *STORED_COLUMN_NAMES])
    full_rows = filter_storable(
        articles if text_source is None else text_source
    ).select(*columns, sort_key)
    full_rows = full_rows.filter(F.lit(count > 0))
    join_keys = ["title", "_turn"]
    if can_broadcast(numbered):
        entries = keep_first(
            full_rows.join(F.broadcast(numbered), join_keys), join_keys, ["ticker"]
        )
    else:
        entries = keep_first(full_rows, join_keys, ["ticker"]).join(numbered, join_keys)
    entries = entries.drop("_turn").withColumn("id", F.col("id") + get_max_id(stored))
    return entries.withColumnsRenamed(STORED_COLUMN_NAMES)


def _to_stored_schema(df: DataFrame, generation: int) -> DataFrame:
    return df.withColumn(GENERATION, F.lit(generation)).to(_STORED_SCHEMA)


class ScoreStore:
    """The persisted score table. Writes are atomic; if two run concurrently, the later one fails."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path

    def _open(self) -> Table:
        return Table(self._spark, self.path, SENTIMENT_SCORES)

    def create(self, initial: DataFrame | None = None) -> "ScoreStore":
        """Create the store, empty or as a copy of ``initial``. An existing store is left unchanged."""
        table = self._open()
        if initial is None:
            table.create()
        elif not table.exists:
            table.replace(_to_stored_schema(initial, 0))
        return self

    def read(self, limit: int | None = None) -> DataFrame:
        return limit_by_id(self._open().read(), limit)

    def stream(self) -> DataFrame:
        """Stream rows as they are written. A higher ``generation`` supersedes all earlier ones."""
        return Table(self._spark, self.path, _STORED_SCHEMA).stream()

    def append_if_absent(
        self,
        articles: DataFrame,
        order_by: Sequence[str],
        scorer: Scorer = lexicon_scorer,
        processed_at: datetime | None = None,
        text_source: DataFrame | None = None,
    ) -> int:
        """Append the cleaned articles whose title is new, and return the number of rows written.

        Only new articles are scored. If there are none, the store is left unchanged. For
        ``text_source``, see ``build_new_entries``.
        """
        table = self._open()
        with scratch.scope():
            entries = build_new_entries(articles, order_by, table.read(), text_source)
            scored = score_text(entries, scorer, "article_text")
            timestamped = scored.withColumn(
                "processed_date", instant_or_now(processed_at)
            )
            return table.append(
                _to_stored_schema(timestamped, table.progress.get(GENERATION, 0))
            )

    def clean_and_append(
        self,
        raw_articles: DataFrame,
        order_by: Sequence[str],
        scorer: Scorer = lexicon_scorer,
        processed_at: datetime | None = None,
    ) -> int:
        """Normalize and deduplicate scraped articles, then pass them to ``append_if_absent``."""
        normalized = normalize(raw_articles)
        deduplicated = deduplicate_articles(normalized, order_by)
        return self.append_if_absent(
            deduplicated, order_by, scorer, processed_at, normalized
        )

    def rescore(self, scorer: Scorer = lexicon_scorer) -> None:
        """Recompute all stored scores as a new generation, leaving the other columns unchanged."""
        table = self._open()
        generation = table.progress.get(GENERATION, 0) + 1
        rescored = score_text(
            repartition_if_small(table.read(), "id"), scorer, "article_text"
        )
        table.replace(_to_stored_schema(rescored, generation), {GENERATION: generation})
