"""Predefined corpus queries over a data directory, each a function of ``(spark, data_dir)``.

A ``*_SQL`` constant next to a query is its DuckDB SQL equivalent. The tests compare their results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.llm.bpe.tokenizer import Tokenizer
from reelwire.llm.decontamination import find_contamination
from reelwire.llm.jaccard.join import JaccardJoin
from reelwire.llm.jaccard.shingles import Similarity
from reelwire.llm.pii.detection import detect_pii
from reelwire.llm.pii.examples import generate_examples
from reelwire.llm.pii.patterns import KINDS
from reelwire.llm.pii.tagger import Tagger
from reelwire.llm.search.index import KdIndex
from reelwire.llm.secrets.examples import generate_synthetic_findings
from reelwire.llm.secrets.scanner import SecretScanner
from reelwire.llm.sharding import assign_shards
from reelwire.llm.tables import read_corpus_table
from reelwire.llm.toxicity import REJECT_THRESHOLD, ToxicityModel
from reelwire.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    apply_rules,
    classify_urls,
)
from reelwire.operators.frames import with_column_no_inline
from reelwire.scratch import materialize

SHARDS = 24
RECORD_HEADER_BYTES = 8

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII in ``spans``, as comma-separated ``kind:start:end`` entries.

    The per-kind counts and ``base_sha256`` cover only the pattern matches, and ``n_learned``
    counts the spans added by the tagger.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    detected_spans = detect_pii("text", Tagger.fit(generate_examples(docs)))
    pattern_spans = F.filter("found", lambda span: ~span["learned"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return with_column_no_inline(
        docs.select("doc_id", "text"), "found", detected_spans
    ).select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        (F.size("found") - F.size(pattern_spans)).cast("long").alias("n_learned"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item with at most 20% of its words edited."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector ID, return the five other vectors with the highest inner product.

    Components are first quantised to integers, ``floor(256 * x)``, so that scores are exact. A
    vector is excluded if it is null, or if any component is null, non-finite or overflows a long.
    """

    def quantise(x: Column) -> Column:
        scaled = 256 * x.cast("double")
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    vectors = read_corpus_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return KdIndex.build(vectors).search(vectors.filter(F.col("vec_id") % 50 == 0), k=5)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return (
        Tokenizer.read()
        .round_trip(docs)
        .select(
            "doc_id",
            "n_tokens",
            F.sha2(ids, 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, keeping the shards roughly equal in bytes.

    The shard key is a hash of the text, which shuffles the corpus and keeps duplicates together.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = materialize(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.length(content).cast("long") + RECORD_HEADER_BYTES).alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.xxhash64(content).alias("key"),
        )
    )
    sharded = assign_shards(
        records, SHARDS, size=F.col("size"), key=F.col("key"), record_id=F.col("doc_id")
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def is_held_out() -> Column:
    """Return true for the third of documents whose labels are held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on these documents, excluding the held-out labels."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return ToxicityModel.from_labels(docs, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the rejection threshold."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_column_no_inline(
        docs, "score", toxicity_model(docs, data_dir).score()
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= REJECT_THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL. The URLs that match a rule are the model's training data."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    model = UrlModel.fit(apply_rules(pages, URL_RULES))
    return classify_urls(pages, URL_RULES, model).drop("url")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credential's offsets in its document, with a digest instead of the raw value."""
    docs = read_corpus_table(spark, data_dir, "documents")
    findings = SecretScanner.fit(generate_synthetic_findings(spark)).scan(
        docs, path=F.col("source")
    )
    digest = F.sha2("candidate", 256).alias("secret_sha256")
    return findings.filter("is_secret").select(
        "doc_id", "start", "end", "score", digest
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin.of(docs, Similarity(shingle_words=3, percent=90)).components()


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER next, lead(word, 2) OVER next) AS s
    FROM (SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words)
    WINDOW next AS (PARTITION BY doc_id ORDER BY i)
    QUALIFY i <= greatest(1, n - 2)
), sizes AS (
    SELECT doc_id, count(s) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (s) GROUP BY a, b
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 90 * (x.n + y.n - common.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""
