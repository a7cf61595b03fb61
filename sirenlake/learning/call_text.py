"""A call text classifier that runs inside Spark, for batch inference without a hosted model."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    get,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    transform,
    xxhash64,
)

from sirenlake.schemas import STRING, schema
from sirenlake.sources import storage
from sirenlake.sources.literals import create_literal_df

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# The model is sent to every executor, so its size must not grow with the training data. Words are
# therefore hashed into this many buckets, and the vocabulary is large enough to hold all of them.
WORD_BUCKETS = 2**18


@dataclass(frozen=True)
class CallTextModel:
    """A language-agnostic, bag-of-words Naive Bayes classifier for call text."""

    labels: Sequence[str]
    fitted: PipelineModel

    @classmethod
    def train(
        cls, incidents: DataFrame, target_col: str, labels: Sequence[str]
    ) -> "CallTextModel":
        """Fit ``target_col`` from ``call_text`` on the incidents where it is one of ``labels``.

        Each label's name is added as a synthetic example, so the model includes every class even
        if some are absent from the training data.
        """
        labels = sorted(labels)
        seed_df = create_literal_df(
            incidents.sparkSession,
            [(label, label) for label in labels],
            schema(call_text=STRING, **{target_col: STRING}),
        )
        train_df = (
            incidents.filter(col(target_col).isin(labels))
            .select(seed_df.columns)
            .union(seed_df)
        )
        label_index = array_position(lit(labels), col(target_col)) - 1
        stages = [
            CountVectorizer(
                inputCol="buckets", outputCol="features", vocabSize=WORD_BUCKETS
            ),
            NaiveBayes(smoothing=0.5),
        ]
        train_df = train_df.select(_hash_word_buckets(), label_index.alias("label"))
        return cls(labels, Pipeline(stages=stages).fit(train_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CallTextModel":
        labels = json.loads(storage.read_text(spark, f"{path}/labels.json"))
        return cls(labels, PipelineModel.load(f"{path}/stages"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.fitted.save(f"{path}/stages")
        storage.write_text(spark, f"{path}/labels.json", json.dumps(self.labels))

    @property
    def commonest_label(self) -> str:
        """The majority class, with ties broken alphabetically."""
        return self.labels[self.fitted.stages[-1].pi.toArray().argmax()]

    def label(self, calls: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted label as ``output_col`` and its probability as ``confidence``."""
        return self.fitted.transform(calls.select("*", _hash_word_buckets())).select(
            *calls.columns,
            get(lit(self.labels), col("prediction").cast("int")).alias(output_col),
            array_max(vector_to_array("probability")).alias("confidence"),
        )


def _hash_word_buckets() -> Column:
    """Hash a call's words into distinct buckets. The model ignores buckets unseen in training."""
    words = regexp_extract_all(
        lower(coalesce("call_text", lit(""))), lit(WORD_PATTERN), 0
    )
    buckets = transform(words, lambda word: pmod(xxhash64(word), WORD_BUCKETS))
    return array_distinct(buckets).cast("array<string>").alias("buckets")
