"""Flattening of the article record batches delivered by scrapers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_ORDER = ["run_date", "batch_id", "record_pos"]


def explode_records(batches: DataFrame) -> DataFrame:
    """Explode records into rows with batch metadata, dropping null records after numbering."""
    metadata_cols = ["run_date", "ticker", "source_id"]
    return (
        batches.select(
            "batch_id", *metadata_cols, F.posexplode("records").alias("pos", "record")
        )
        .filter(F.col("record").isNotNull())
        .select(
            "batch_id",
            (F.col("pos") + 1).alias("record_pos"),
            *metadata_cols,
            "record.*"
        )
    )
