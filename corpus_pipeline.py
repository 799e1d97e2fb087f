"""Pipeline that converts raw documents into token IDs for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves the
columns of ``docs``.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.llm.bpe.tokenizer import Tokenizer
from reelwire.llm.common.batches import sanitize_text
from reelwire.llm.decontamination import drop_contaminated
from reelwire.llm.jaccard.join import drop_near_duplicates
from reelwire.llm.queries import toxicity_model
from reelwire.llm.secrets.examples import generate_synthetic_findings
from reelwire.llm.secrets.scanner import REDACTION_MARKER, SecretScanner
from reelwire.llm.tables import read_corpus_table
from reelwire.scratch import new_scratch_path, scope
from reelwire.session import create_cluster_session, create_local_session
from reelwire.sources.tables import Table

log = logging.getLogger(__name__)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model. Null and empty texts get the lowest score."""
    return toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Documents
    with no words or no ID are retained, and identical rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with no words are retained."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for redacted texts. No rows are dropped."""
    redacted_df = SecretScanner.fit(generate_synthetic_findings(spark)).redact(
        docs, path=F.col("source")
    )
    redacted_length = F.when(F.col("text").contains(REDACTION_MARKER), F.length("text"))
    return redacted_df.withColumn(
        "n_chars", redacted_length.otherwise(F.col("n_chars"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``decodes_to_text`` round-trip flag.

    Null text is treated as empty and yields no tokens. Existing columns with these names are
    overwritten, and any ``decoded`` column is dropped.
    """
    decodes_to_text = F.col("decoded") == sanitize_text("text").cast("binary")
    decoded_df = Tokenizer.read().round_trip(docs)
    return decoded_df.withColumn("decodes_to_text", decodes_to_text).drop(
        "text", "decoded"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet.

    Each stage commits a table named after it under ``output``. A rerun with the same directory
    skips completed stages, so use a new directory for different input. If ``output`` is omitted,
    the tables only last for the lifetime of the application.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = Table(spark, f"{output}/{name}")
        if table.exists:
            log.info("%s was finished by an earlier run", name)
        else:
            with scope():
                row_count = table.replace(stage(spark, docs, sf_dir))
            log.info("%s kept %d documents", name, row_count)
        docs = table.read()
    return docs


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "--local", action="store_true", help="run on this machine's cores"
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="folder for one table per stage"
    )
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    run(
        spark or (create_local_session() if args.local else create_cluster_session()),
        args.data,
        args.output,
    )


if __name__ == "__main__":
    main()
