"""A sentiment scorer trained on labelled articles."""

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.functions.arrays import bind_once, array_tail
from reelwire.functions.text import is_blank, words
from reelwire.news.scoring import SCORE_COLUMN
from reelwire.operators.frames import create_literal_df, repartition_if_small
from reelwire.schemas import BOOLEAN, STRING, schema
from reelwire.sources.tables import publish, read_table

NUM_FEATURES = 1 << 16
REGULARIZATION = 0.01
ITERATIONS = 15


def _extract_ngrams(text: Column) -> Column:
    """Extract unigrams and bigrams; bigrams separate ``raised costs`` from ``raised profits``."""

    def append_bigrams(tokens: Column) -> Column:
        bigrams = F.zip_with(
            tokens, array_tail(tokens), lambda a, b: F.concat(a, F.lit(" "), b)
        )
        return F.concat(tokens, F.array_compact(bigrams))

    return bind_once(words(text), append_bigrams)


def _with_features(rows: DataFrame, text: str, num_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="_features", numFeatures=num_features
    )
    return hashing_tf.transform(rows.withColumn("_terms", _extract_ngrams(F.col(text))))


@dataclass(frozen=True)
class SentimentModel:
    """Logistic regression on hashed n-grams. Instances are callable as scorers in the news jobs."""

    classifier: LogisticRegressionModel

    @classmethod
    def fit(
        cls, examples: DataFrame, num_features: int = NUM_FEATURES
    ) -> "SentimentModel":
        """Train a classifier to predict ``is_positive`` from ``text``.

        One empty text per class is added so training succeeds even if one or both classes are
        missing.
        """
        train_schema = schema(text=STRING, is_positive=BOOLEAN)
        prior_df = create_literal_df(
            examples.sparkSession, [("", True), ("", False)], train_schema
        )
        train_df = repartition_if_small(
            examples.select(train_schema.names).unionByName(prior_df), "text"
        )
        labelled_df = train_df.withColumn("_label", F.col("is_positive").cast("double"))
        estimator = LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            probabilityCol="_probability",
            rawPredictionCol="",
            predictionCol="",
            regParam=REGULARIZATION,
            maxIter=ITERATIONS,
            standardization=False,
        )
        return cls(estimator.fit(_with_features(labelled_df, "text", num_features)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a new model version, updating the ``current`` pointer only after it is written."""
        name = f"classifier-{uuid.uuid4().hex}"
        self.classifier.save(f"{path}/{name}")
        publish(
            create_literal_df(spark, [(name,)], schema(name=STRING)), f"{path}/current"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        current_version = read_table(spark, f"{path}/current").head()
        return cls(LogisticRegressionModel.load(f"{path}/{current_version.name}"))

    def __call__(self, rows: DataFrame, text: str) -> DataFrame:
        scored_df = self.classifier.transform(
            _with_features(rows, text, self.classifier.numFeatures)
        )
        return scored_df.select(
            *rows.columns, vector_to_array("_probability")[1].alias(SCORE_COLUMN)
        )


def split_articles(
    articles: DataFrame, labels: DataFrame, test_start_date: date
) -> DataFrame:
    """Deduplicate articles, join labels and assign ``split``: blank, unlabelled, train or test."""
    split = (
        F.when(is_blank(F.col("text")), "blank")
        .when(F.col("is_positive").isNull(), "unlabelled")
        .when(F.col("run_date") < test_start_date, "train")
        .otherwise("test")
    )
    deduplicated_df = articles.select("article_id", "run_date", "text").dropDuplicates(
        ["article_id"]
    )
    return deduplicated_df.join(labels, "article_id", "left").withColumn("split", split)
