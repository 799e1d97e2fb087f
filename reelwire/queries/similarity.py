"""Item-item similarity and recommendation queries based on user ratings."""

from pyspark.sql import DataFrame, SparkSession

from reelwire.queries import shared_sql as sql
from reelwire.queries.defaults import TARGET_TITLE, resolve_output_folder
from reelwire.queries.top_rated import TOP_RATED_MOVIES_SQL
from reelwire.ratings import bias, pairs, similarity, sketches, walk
from reelwire.ratings.matrix import RatingMatrix
from reelwire.sources.inputs import read_inputs
from reelwire.sources.tables import publish


def _tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "ratings", "movies")


def _build_rating_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    return RatingMatrix.build(*_tables(spark, data_dir))


_NEIGHBOURS_CTE = """neighbours AS (
    SELECT target,
        (row_number() OVER (PARTITION BY target ORDER BY score DESC, title))::INT AS rank,
        title, score, co_occurrence, strength
    FROM scores JOIN strengths USING (title)
    WHERE title <> target AND co_occurrence >= 50 AND score IS NOT NULL QUALIFY rank <= 10)"""
_TARGET_SCORES_CTE = sql.build_correlations_cte(f"a.title = {sql.TARGET}")
_ALL_SCORES_CTE = sql.build_correlations_cte("a.title <> b.title")


def similar_movies(
    spark: SparkSession,
    data_dir: str,
    target: str = TARGET_TITLE,
    output: str | None = None,
) -> DataFrame:
    """Publish the top ten titles by rating correlation with the target."""
    report = similarity.similar_movies(*_tables(spark, data_dir), target)
    return publish(report, f"{resolve_output_folder(spark, output)}/similar_movies")


SIMILAR_MOVIES_SQL = f"""
WITH {sql.MATRIX_CELLS_CTE}, {_TARGET_SCORES_CTE}, {_NEIGHBOURS_CTE} SELECT * EXCLUDE (target) FROM neighbours
"""


def target_correlations(
    spark: SparkSession, data_dir: str, target: str = TARGET_TITLE
) -> DataFrame:
    """Return each title's correlation and co-rater count with the target, before thresholding."""
    return similarity.target_correlations(*_tables(spark, data_dir), target)


TARGET_CORRELATIONS_SQL = f"""
WITH {sql.MATRIX_CELLS_CTE}, {_TARGET_SCORES_CTE}
SELECT title, score, CASE WHEN title <> target THEN co_occurrence ELSE 0 END AS co_occurrence,
    strength
FROM strengths LEFT JOIN scores USING (title) WHERE EXISTS (FROM scores)
"""


def similar_to_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar titles for each top-rated title."""
    return similarity.similar_to_top_rated(*_tables(spark, data_dir))


SIMILAR_TO_TOP_RATED_SQL = f"""
WITH {sql.MATRIX_CELLS_CTE}, best AS ({TOP_RATED_MOVIES_SQL}),
{sql.build_correlations_cte("a.title IN (SELECT title FROM best)")}, {_NEIGHBOURS_CTE}
SELECT best.rank AS target_rank, neighbours.* FROM neighbours JOIN best ON best.title = target
"""


def similar_movies_all(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the ten most similar titles for each title."""
    neighbours = pairs.similar_movies_all(_build_rating_matrix(spark, data_dir))
    return publish(
        neighbours, f"{resolve_output_folder(spark, output)}/similar_movies_all"
    )


SIMILAR_MOVIES_ALL_SQL = f"WITH {sql.MATRIX_CELLS_CTE}, {_ALL_SCORES_CTE}, {_NEIGHBOURS_CTE} SELECT * FROM neighbours"


def highly_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all title pairs with a correlation of at least 0.95 and at least 50 co-raters."""
    return pairs.find_highly_similar_pairs(_build_rating_matrix(spark, data_dir))


HIGHLY_SIMILAR_PAIRS_SQL = f"""
WITH {sql.MATRIX_CELLS_CTE}, {sql.build_correlations_cte("a.title < b.title")}
SELECT target AS title_a, title AS title_b, score, co_occurrence
FROM scores WHERE co_occurrence >= 50 AND score >= 0.95
"""


def recommend_from_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated titles per user, based on similarity to titles they liked."""
    return pairs.recommend_from_similar(_build_rating_matrix(spark, data_dir))


RECOMMEND_FROM_SIMILAR_SQL = f"""
WITH {sql.MATRIX_CELLS_CTE}, {_ALL_SCORES_CTE}, {_NEIGHBOURS_CTE},
proposals AS (
    SELECT user_id, n.title, round(sum(score), 9) AS weight, count(*) AS liked_count
    FROM cells JOIN neighbours n ON n.target = cells.title
    WHERE rating >= 4 AND score > 0 GROUP BY ALL)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, title))::INT AS rank,
    title, weight, liked_count
FROM proposals ANTI JOIN cells USING (user_id, title) QUALIFY rank <= 10
"""


def similar_title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles into the connected components of the similarity graph."""
    return pairs.cluster_titles(_build_rating_matrix(spark, data_dir))


SIMILAR_TITLE_CLUSTERS_SQL = f"""
WITH RECURSIVE {sql.MATRIX_CELLS_CTE}, {_ALL_SCORES_CTE},
links AS MATERIALIZED (SELECT target, title FROM scores WHERE co_occurrence >= 50 AND score >= 0.5),
reach(title, other) AS (
    SELECT title, title FROM links
    UNION SELECT reach.title, links.title FROM reach JOIN links ON links.target = reach.other),
named AS (SELECT title, min(other) AS cluster_title, count(*) AS cluster_size FROM reach GROUP BY 1)
SELECT * FROM named JOIN (SELECT title, count(*) AS link_count FROM links GROUP BY 1) USING (title)
"""


def related_titles_random_walk(
    spark: SparkSession, data_dir: str, target: str = TARGET_TITLE
) -> DataFrame:
    """Score titles by personalized PageRank from the target over the user-title graph of likes."""
    return walk.rank_related_titles(_build_rating_matrix(spark, data_dir), target)


_PAGERANK_ITERATION_CTES = "".join(
    f""",
shares_{step} AS MATERIALIZED (
    SELECT user_id, sum(weight / fan_count) / any_value(like_count) AS share
    FROM weights_{step} JOIN likes USING (title) GROUP BY user_id),
weights_{step + 1} AS MATERIALIZED (
    SELECT title, 0.85 * sum(share) + if(title = {sql.TARGET}, 0.15, 0) AS weight
    FROM shares_{step} JOIN likes USING (user_id) GROUP BY title)"""
    for step in range(10)
)
RELATED_TITLES_RANDOM_WALK_SQL = f"""
WITH {sql.MATRIX_CELLS_CTE},
likes AS MATERIALIZED (
    SELECT user_id, title, count(*) OVER (PARTITION BY title) AS fan_count,
        count(*) OVER (PARTITION BY user_id) AS like_count
    FROM cells WHERE rating >= 4),
weights_0 AS (SELECT {sql.TARGET} AS title, 1::DOUBLE AS weight){_PAGERANK_ITERATION_CTES}
SELECT DISTINCT title, weight, fan_count FROM weights_10 JOIN likes USING (title)
"""


def debiased_title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's mean rating, adjusted for user bias and regularized for low counts."""
    return bias.debiased_title_ratings(_build_rating_matrix(spark, data_dir))


_BIAS_ITERATION_CTES = "".join(
    f""",
titles_{step + 1} AS MATERIALIZED (
    SELECT title, sum(excess - shift) / (count(*) + 10) AS shift
    FROM centred JOIN users_{step} USING (user_id) GROUP BY title),
users_{step + 1} AS MATERIALIZED (
    SELECT user_id, sum(excess - shift) / (count(*) + 10) AS shift
    FROM centred JOIN titles_{step + 1} USING (title) GROUP BY user_id)"""
    for step in range(10)
)
DEBIASED_TITLE_RATINGS_SQL = f"""
WITH {sql.TITLE_RATINGS_CTE},
centred AS MATERIALIZED (SELECT user_id, title, rating - avg(rating) OVER () AS excess FROM titled),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS shift FROM titled){_BIAS_ITERATION_CTES}
SELECT title, rating_count, mean_rating, (SELECT avg(rating) FROM titled) + shift AS adjusted_rating
FROM (SELECT title, {sql.MEAN_AND_COUNT} FROM titled GROUP BY title) JOIN titles_10 USING (title)
"""


def approx_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of frequently rated titles whose rater sets have Jaccard similarity >= 0.2."""
    return pairs.find_overlapping_audiences(_build_rating_matrix(spark, data_dir))


OVERLAPPING_AUDIENCES_SQL = f"""
WITH {sql.MATRIX_CELLS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY title) AS raters FROM cells QUALIFY raters >= 35)
SELECT a.title AS title_a, b.title AS title_b, count(*) AS co_occurrence,
    count(*) / (a.raters + b.raters - count(*)) AS overlap
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.title < b.title
GROUP BY a.title, b.title, a.raters, b.raters HAVING overlap >= 0.2::DOUBLE
"""


def approx_co_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the co-rater count for each pair of the 100 most-rated titles."""
    return sketches.estimate_shared_audiences(*_tables(spark, data_dir))


EXACT_SHARED_AUDIENCES_SQL = f"""
WITH {sql.TITLE_RATINGS_CTE},
audiences AS (
    SELECT title, list(DISTINCT user_id) AS raters
    FROM titled GROUP BY title ORDER BY count(*) DESC, title LIMIT 100)
SELECT a.title AS title_a, b.title AS title_b, len(list_intersect(a.raters, b.raters)) AS shared,
    len(a.raters) + len(b.raters) - shared AS either
FROM audiences a JOIN audiences b ON a.title < b.title
"""
