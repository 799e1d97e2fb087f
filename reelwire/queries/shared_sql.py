"""DuckDB SQL fragments shared across queries."""

from reelwire.queries.defaults import TARGET_TITLE

TARGET = f"'{TARGET_TITLE}'"

WHITESPACE = (
    r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
STRIPPED_TITLE = f"regexp_replace(title, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"
COLLAPSED_TEXT = f"regexp_replace(text, '{WHITESPACE}+', ' ', 'g')"
SCORE_DATE = "make_timestamp(epoch_us(processed_date))::DATE"

AGE_GROUP = """CASE WHEN age > 45 THEN '46+' WHEN age > 35 THEN '36-45'
    WHEN age > 25 THEN '26-35' WHEN age > 19 THEN '20-25' END"""

SEGMENTS_CTE = f"""segments AS (
    SELECT user_id, occupation, {AGE_GROUP} AS age_group
    FROM users WHERE occupation IS NOT NULL AND age > 19)"""

GENRE_FLAGS_CTE = """flags AS (
    SELECT movie_id, title, flag, is_genre
    FROM (SELECT * EXCLUDE (genre_unknown) FROM movies)
    UNPIVOT INCLUDE NULLS (is_genre FOR flag IN (COLUMNS('genre_'))))"""

GENRES_CTE = f"""{GENRE_FLAGS_CTE}, genres AS (
    SELECT movie_id, replace(flag, 'genre_', '') AS genre, title FROM flags WHERE is_genre = 1)"""

GENRE_RATINGS_CTE = f"""{SEGMENTS_CTE}, {GENRES_CTE}, entries AS (
    SELECT * FROM ratings JOIN segments USING (user_id) JOIN genres USING (movie_id))"""

TITLE_RATINGS_CTE = """titled AS (
    SELECT user_id, movie_id, title, rating, unix_timestamp
    FROM ratings JOIN movies USING (movie_id) WHERE rating IS NOT NULL AND title IS NOT NULL)"""

MEAN_AND_COUNT = (
    "sum(rating)::DOUBLE / count(*) AS mean_rating, count(*) AS rating_count"
)

MATRIX_CELLS_CTE = f"""{TITLE_RATINGS_CTE},
cells AS (
    SELECT user_id, title, sum(rating)::DOUBLE / count(*) AS rating, count(*) AS rating_count
    FROM titled GROUP BY user_id, title),
strengths AS (SELECT title, count(*) AS strength FROM titled GROUP BY title)"""

NORMALIZED_CTE = f"""normalized AS (
    SELECT *, sha256(coalesce(title, '') || coalesce(left(text, 200), '')) AS content_hash
    FROM (SELECT DISTINCT * REPLACE ({STRIPPED_TITLE} AS title, trim({COLLAPSED_TEXT}, ' ') AS text)
          FROM articles))"""

CLEANED_CTE = f"""{NORMALIZED_CTE}, cleaned AS (
    SELECT * FROM normalized
    QUALIFY article_id = min(article_id) OVER (PARTITION BY run_date, ticker, content_hash))"""


def build_correlations_cte(condition: str) -> str:
    """Build a ``scores`` CTE correlating targets ``a`` with titles ``b`` matching ``condition``."""
    return f"""scores AS (
    SELECT a.title AS target, b.title, count(*) AS co_occurrence,
        CASE WHEN min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
             THEN round(corr(a.rating, b.rating), 9) + 0.0 END AS score
    FROM cells a JOIN cells b USING (user_id) WHERE {condition} GROUP BY a.title, b.title)"""
