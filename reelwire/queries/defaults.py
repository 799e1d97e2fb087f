"""Default titles, dates and output folder for the queries."""

from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from reelwire.scratch import new_scratch_path

TARGET_TITLE = "Quillmoor Signal, The (1995)"
COMPARED_TITLE = "Harbor of Velmireth (1996)"
MATRIX_COLUMNS = {
    "quillmoor": TARGET_TITLE,
    "quillmoor_ii": "Quillmoor Signal II, The (1997)",
    "harbor": COMPARED_TITLE,
    "cafe": "Café Orlunth (1993)",
}

RUN_DAY = date(2024, 4, 8)
RUN_TIME = datetime(2024, 4, 8, 19, tzinfo=timezone.utc)

BACKFILL_START = date(2021, 1, 1)
BACKFILL_MONTHS = 36
SECOND_DELIVERY_START = date(2023, 1, 1)
RATINGS_TEST_START = date(2023, 10, 1)
ARTICLES_TEST_START = date(2024, 3, 1)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return str(output) if output else new_scratch_path(spark)
