"""Read corpus tables, stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns. The operators require the following:

    ========== =================================
    documents  doc_id, text, source
    labels     doc_id, toxic (1, 0 or null)
    benchmark  item_id, text
    embeddings vec_id, embedding
    pages      page_id, url
    ========== =================================
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
