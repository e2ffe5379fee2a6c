"""Topic modelling of post terms with latent Dirichlet allocation (LDA)."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    desc,
    desc_nulls_last,
    explode,
    floor,
    inline,
    least,
    lit,
    row_number,
    sequence,
)

from storypulse.domain import SEED
from storypulse.functions.arrays import argmax, literal_array, literal_map
from storypulse.operators.lda import fit_lda, inferred_shares, packed_counts
from storypulse.operators.quantiles import engagement_summary
from storypulse.operators.reshape import (
    collect_at_most,
    top_n_per_group,
    create_local_dataframe,
    flatten_struct,
)
from storypulse.operators.terms import VocabularyLimits, build_vocabulary
from storypulse.parallel import run_concurrently
from storypulse.sources import files
from storypulse.sources.scratch import checkpoint, materialize

TOPICS = 8

_LDA, _VOCABULARY = "lda", "vocabulary.json"
_MAX_TOPICS = 10_000
_LEAST_ROWS_PER_TASK = 1_000
_MOST_ROWS_PER_TASK = 100_000
_TASKS_FOR_FEW_ROWS = 8
_WEIGHTS_SCHEMA = "topic int, term string, term_index int, weight double"


@dataclass(frozen=True)
class TopicModel:
    """A vocabulary and the LDA model fitted on it. ``lda`` is None if the vocabulary is empty."""

    topics: int
    vocabulary: tuple[str, ...]
    lda: LocalLDAModel | None

    def with_shares(self, documents: DataFrame) -> DataFrame:
        """Add ``known_terms`` and ``topic_shares``. Documents with no in-vocabulary terms get uniform shares."""
        uniform = literal_array([1 / self.topics] * self.topics)
        if self.lda is None:
            return documents.withColumns(
                {"known_terms": lit(0).cast("bigint"), "topic_shares": uniform}
            )
        inferred = inferred_shares(documents, self.vocabulary, self.lda)
        return flatten_struct(documents.withColumn("_inferred", inferred), "_inferred")

    def term_weights(self, spark: SparkSession) -> DataFrame:
        """Return the probability of each vocabulary term in each topic."""
        if self.lda is None:
            return create_local_dataframe(spark, [], _WEIGHTS_SCHEMA)
        weights = self.lda.describeTopics(len(self.vocabulary)).select(
            "topic",
            inline(arrays_zip("termIndices", "termWeights")).alias(
                "term_index", "weight"
            ),
        )
        term = literal_array(self.vocabulary)[col("term_index")]
        return weights.select("topic", term.alias("term"), "term_index", "weight")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model. The vocabulary is written last and serves as the completion marker."""
        if self.lda is not None:
            self.lda.write().overwrite().save(files.join_path(model_dir, _LDA))
        files.write_json(
            spark,
            files.join_path(model_dir, _VOCABULARY),
            {"topics": self.topics, "terms": self.vocabulary},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "TopicModel":
        """Load a model written by :meth:`save`."""
        metadata = files.read_json(
            spark, files.join_path(model_dir, _VOCABULARY), "the topic model"
        )
        if not metadata["terms"]:
            return cls(metadata["topics"], (), None)
        for subdir in "metadata", "data":
            files.require_input(spark, files.join_path(model_dir, _LDA, subdir))
        return cls(
            metadata["topics"],
            tuple(metadata["terms"]),
            LocalLDAModel.load(files.join_path(model_dir, _LDA)),
        )


def _repartition_by_content(term_counts: DataFrame) -> DataFrame:
    """Partition and sort rows deterministically by content, because LDA samples them by position.

    Duplicate rows are shuffled as a count and salted across consecutive partitions to avoid skew.
    """
    copies = col("copies")
    deduplicated = materialize(
        term_counts.groupBy(*term_counts.columns).agg(count("*").alias("copies")),
        "term-counts",
    )
    (row_count,) = deduplicated.agg(F.sum(copies)).first()
    num_partitions = max(
        min(row_count // _LEAST_ROWS_PER_TASK + 1, _TASKS_FOR_FEW_ROWS),
        row_count // _MOST_ROWS_PER_TASK + 1,
    )
    salted = deduplicated.withColumn(
        "share", explode(sequence(lit(1), least(copies, lit(num_partitions))))
    )
    partitioned = salted.repartitionById(
        num_partitions, (col("digest") % num_partitions + col("share")).cast("int")
    )
    repeat_count = (floor((copies - col("share")) / num_partitions) + 1).cast("int")
    exploded = partitioned.sortWithinPartitions("digest").withColumn(
        "copy", explode(sequence(lit(1), repeat_count))
    )
    return checkpoint(exploded.select(*term_counts.columns))


def fit_topic_models(
    documents: DataFrame,
    topic_counts: Sequence[int],
    limits: VocabularyLimits = VocabularyLimits(),
    passes: int = 20,
    updates_per_pass: int = 2,
    seed: int = SEED,
) -> list[TopicModel]:
    """Build a shared vocabulary from ``terms`` and fit one model per topic count with online variational Bayes.

    Both priors are ``1 / topics``. The result does not depend on how the documents are partitioned or ordered.
    ``documents`` is scanned more than once, so materialize it first if its terms are expensive to compute.
    """
    vocabulary_rows = (
        build_vocabulary(documents, **asdict(limits))
        .orderBy("term_index")
        .select("term")
        .collect()
    )
    vocabulary = tuple(row.term for row in vocabulary_rows)
    if not vocabulary:
        return [TopicModel(topics, vocabulary, None) for topics in topic_counts]
    estimators = [
        _build_lda(topics, passes, updates_per_pass, seed) for topics in topic_counts
    ]
    term_counts = _repartition_by_content(
        packed_counts(documents, vocabulary)
    ).persist()
    try:
        models = run_concurrently(
            [
                partial(fit_lda, term_counts, len(vocabulary), estimator)
                for estimator in estimators
            ]
        )
    finally:
        term_counts.unpersist()
    return [
        TopicModel(topics, vocabulary, lda) for topics, lda in zip(topic_counts, models)
    ]


def fit_topic_model(documents: DataFrame, topics: int = TOPICS, **kwargs) -> TopicModel:
    """Fit a single model, forwarding ``kwargs`` to :func:`fit_topic_models`."""
    return fit_topic_models(documents, [topics], **kwargs)[0]


def _build_lda(topics: int, passes: int, updates_per_pass: int, seed: int) -> LDA:
    return LDA(
        featuresCol="_counts",
        topicDistributionCol="_mixture",
        k=topics,
        seed=seed,
        docConcentration=[1 / topics] * topics,
        topicConcentration=1 / topics,
        optimizeDocConcentration=False,
        maxIter=passes * updates_per_pass,
        subsamplingRate=1 / updates_per_pass,
        # Each mini-batch covers a large fraction of the corpus, so early updates need almost no damping.
        learningOffset=1.0,
    )


def topic_names(topic_labels: DataFrame) -> dict[int, str]:
    """Return the manually assigned label for each topic index, sorted by index."""
    rows = collect_at_most(
        topic_labels.select("topic", "topic_label"), _MAX_TOPICS, "topic labels"
    )
    return dict(sorted(rows))


def topic_label(topic: Column, names: Mapping[int, str]) -> Column:
    """Look up the label for a topic index, falling back to ``topic_<index>``."""
    return coalesce(
        literal_map(names, "bigint", "string")[topic],
        concat(lit("topic_"), topic.cast("string")),
    )


def with_dominant_topic(documents: DataFrame, names: Mapping[int, str]) -> DataFrame:
    """Add the index, label and share of the highest-probability topic in ``topic_shares``."""
    shares = col("topic_shares")
    return documents.withColumn("dominant_topic", argmax(shares)).withColumns(
        {
            "topic_label": topic_label(col("dominant_topic"), names),
            "topic_confidence": array_max(shares),
        }
    )


def top_terms(
    weights: DataFrame, names: Mapping[int, str], limit: int = 12
) -> DataFrame:
    """Return the highest-weighted terms for each topic."""
    ranked = top_n_per_group(weights, ["topic"], [desc("weight"), asc("term")], limit)
    return ranked.select(
        "topic",
        "place",
        topic_label(col("topic"), names).alias("topic_label"),
        "term",
        "weight",
    )


def rank_topics(features: DataFrame, ascending: bool = False) -> DataFrame:
    """Rank topics by the median engagement of their posts, highest first unless ``ascending``."""
    median_order = (
        asc_nulls_last("median_notes") if ascending else desc_nulls_last("median_notes")
    )
    rank = row_number().over(Window.orderBy(median_order, "topic_label"))
    return engagement_summary(features, ["topic_label"]).withColumn("place", rank)
