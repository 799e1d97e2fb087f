"""Queries that flatten, clean, score and trace scraped articles."""

from pyspark.sql import DataFrame, SparkSession

from reelwire.news import cleaning, monitoring, records, revisions, scoring, stories
from reelwire.news.scoring import Scorer, lexicon_scorer
from reelwire.operators.frames import repartition_if_small
from reelwire.queries import shared_sql as sql
from reelwire.sources.inputs import read_input, read_inputs


def records_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the scraped record arrays into one row per article, numbered in array order."""
    return records.explode_records(read_input(spark, data_dir, "scrape_batches"))


RECORDS_TO_ROWS_SQL = """
SELECT batch_id, record_pos::INT AS record_pos, run_date, ticker, source_id,
    record.title, record.text, record.url
FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS record_pos
      FROM scrape_batches)
WHERE record IS NOT NULL
"""


def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace and deduplicate articles within each run and ticker."""
    return cleaning.clean_articles(read_input(spark, data_dir, "articles"))


CLEAN_ARTICLES_SQL = (
    f"WITH {sql.CLEANED_CTE} SELECT * EXCLUDE (content_hash) FROM cleaned"
)


def score_text(
    spark: SparkSession, data_dir: str, scorer: Scorer = lexicon_scorer
) -> DataFrame:
    """Compute a sentiment score for each article; blank text scores as neutral."""
    articles = repartition_if_small(
        read_input(spark, data_dir, "articles"), "article_id"
    )
    return scoring.score_articles(articles, scorer)


def article_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each article would be stored or dropped, and why."""
    articles, stored = read_inputs(spark, data_dir, "articles", "sentiment_scores")
    return monitoring.article_dispositions(articles, stored)


ARTICLE_DISPOSITIONS_SQL = f"""
WITH {sql.NORMALIZED_CTE},
screened AS (
    SELECT *, min(article_id) OVER (PARTITION BY run_date, ticker, content_hash) AS original_id,
        CASE WHEN article_id <> original_id THEN 'duplicate_content'
             WHEN ticker IS NULL OR title IS NULL THEN 'incomplete'
             WHEN title IN (SELECT title FROM sentiment_scores) THEN 'title_in_store' END AS reason
    FROM normalized),
contested AS (
    SELECT *, first_value(article_id) OVER (
        PARTITION BY title, reason ORDER BY run_date, article_id) AS holder_id
    FROM screened)
SELECT article_id, content_hash,
    coalesce(reason, if(article_id = holder_id, 'stored', 'title_taken')) AS disposition,
    CASE disposition WHEN 'duplicate_content' THEN original_id
                     WHEN 'title_taken' THEN holder_id END AS kept_article_id
FROM contested
"""


def story_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles into stories by shared URL or title, linking reprints and headline changes."""
    return stories.story_groups(read_input(spark, data_dir, "articles"))


STORY_GROUPS_SQL = f"""
WITH RECURSIVE
items AS MATERIALIZED (
    SELECT DISTINCT article_id, run_date, ticker, url, {sql.STRIPPED_TITLE} AS title FROM articles),
marks AS (
    SELECT article_id, 'url ' || url AS mark FROM items WHERE url <> ''
    UNION ALL SELECT article_id, 'title ' || title FROM items WHERE title NOT IN ('', 'No Title')),
stars AS (SELECT article_id AS a, min(article_id) OVER (PARTITION BY mark) AS b FROM marks),
links AS MATERIALIZED (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
reach(article_id, origin) AS (
    SELECT article_id, article_id FROM items
    UNION SELECT b, origin FROM reach JOIN links ON a = article_id WHERE origin < b),
members AS (
    SELECT article_id, run_date, ticker, min(origin) AS story_id
    FROM items JOIN reach USING (article_id) GROUP BY ALL)
SELECT article_id, story_id, count(*) OVER story AS story_size,
    count(DISTINCT ticker) OVER story AS ticker_count, min(run_date) OVER story AS first_run
FROM members WINDOW story AS (PARTITION BY story_id)
"""


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of each article URL, with their change type and validity period."""
    return revisions.article_revisions(read_input(spark, data_dir, "articles"))


ARTICLE_REVISIONS_SQL = f"""
WITH {sql.NORMALIZED_CTE},
compared AS (
    SELECT *, CASE WHEN lag(title) OVER history IS NULL THEN 'first'
        WHEN title <> lag(title) OVER history AND text <> lag(text) OVER history THEN 'both'
        WHEN title <> lag(title) OVER history THEN 'title'
        WHEN text <> lag(text) OVER history THEN 'text' END AS changed
    FROM normalized WHERE url <> '' AND title <> '' AND text <> ''
    WINDOW history AS (PARTITION BY url ORDER BY run_date, article_id)),
numbered AS (
    SELECT *, count(changed) OVER (PARTITION BY url ORDER BY run_date, article_id) AS version_no
    FROM compared),
counted AS (SELECT *, count(*) OVER (PARTITION BY url, version_no) AS article_count FROM numbered)
SELECT url, version_no::INT AS version_no, title, text, article_id AS first_article_id,
    run_date AS valid_from, lead(run_date) OVER (PARTITION BY url ORDER BY version_no) AS valid_to,
    article_count, changed
FROM counted WHERE changed IS NOT NULL
"""
