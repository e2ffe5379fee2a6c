"""Document quality scoring with a supervised additive model over text features.

The model is fitted on a bounded random sample of the labelled documents, with features computed on the
executors. Scoring is a single shuffle-free pass over all documents: extract features, look up bins and sum.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from storypulse.llm.additive_model import AdditiveModel, BoostingParams
from storypulse.llm.batches import (
    Batches,
    Columns,
    Words,
    list_column,
    map_batches,
    run_bounds,
    ngram_hashes,
    slices,
    unpack_binary_column,
)
from storypulse.llm.corpus import select_texts_with_id, document_text
from storypulse.shipping import ship_package
from storypulse.sources import files

MAX_TRAINING_ROWS = 50_000

_CHARACTER_CLASSES = {
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "full_stop": ".",
    "pause": ",;:",
    "exclamation": "!?",
    "symbol": "#*$%&@^~=+_\\",
    "markup": "|<>[]{}/",
    "line_feed": "\n",
}
FEATURES = (
    *[f"{name}_share" for name in _CHARACTER_CLASSES],
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

_OTHER_CLASS = len(_CHARACTER_CLASSES)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES.values())
            if chr(byte) in chars
        ),
        _OTHER_CLASS,
    )
    for byte in range(256)
)


def _repetition_stats(
    text_indices: np.ndarray, values: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of duplicate values and the count of the most frequent value."""
    keys = np.sort(
        text_indices.astype(np.uint64) << np.uint64(40)
        | values.astype(np.uint64) & np.uint64((1 << 40) - 1)
    )
    bounds = run_bounds(keys)
    run_text_indices = (keys[bounds[:-1]] >> np.uint64(40)).astype(np.intp)
    counts = np.diff(bounds)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, run_text_indices, counts)
    return np.bincount(run_text_indices, counts - 1, n_texts), max_counts


def _character_shares(texts: pa.Array) -> np.ndarray:
    content, offsets = unpack_binary_column(texts, "u1")
    classes = np.frombuffer(content.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    positions = np.flatnonzero(classes != _OTHER_CLASS)
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    counts = np.bincount(
        text_indices * _OTHER_CLASS + classes[positions],
        minlength=len(texts) * _OTHER_CLASS,
    )
    return counts.reshape(-1, _OTHER_CLASS) / np.maximum(np.diff(offsets), 1)[:, None]


def _repeated_line_shares(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    non_empty = pc.binary_length(lines.values).to_numpy() > 0
    text_indices = lines.value_parent_indices().to_numpy()[non_empty]
    n_repeated, _ = _repetition_stats(
        text_indices,
        lines.values.dictionary_encode().indices.to_numpy()[non_empty],
        len(texts),
    )
    return n_repeated / np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per full, non-null text. Lengths are in bytes; empty texts yield all zeros."""
    words, n_texts = Words.of(texts), len(texts)
    text_indices = np.repeat(np.arange(n_texts), words.counts)
    lengths = pc.binary_length(words.values).to_numpy()
    word_ids = words.values.dictionary_encode().indices.to_numpy().astype(np.uint64)
    repeated_words, top_word_counts = _repetition_stats(text_indices, word_ids, n_texts)
    same_text = text_indices[:-2] == text_indices[2:]
    repeated_trigrams, _ = _repetition_stats(
        text_indices[2:][same_text], ngram_hashes(word_ids, 3)[same_text], n_texts
    )

    totals = [
        np.bincount(text_indices, weights, n_texts)
        for weights in (lengths, lengths <= 3, lengths >= 12)
    ]
    totals += [words.counts - repeated_words, top_word_counts, repeated_trigrams]
    per_word = np.array(totals) / np.maximum(words.counts, 1)
    return np.column_stack(
        [
            _character_shares(texts),
            words.counts,
            *per_word,
            _repeated_line_shares(texts),
        ]
    )


def _extract_features(batches: Batches) -> Columns:
    for batch in slices(batches):
        features = text_features(batch["text"])
        yield [
            batch["draw"],
            batch["label"],
            list_column(features.ravel(), np.arange(len(batch) + 1) * len(FEATURES)),
        ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting_params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a binary classifier on text features, using ``label_col`` of ``labels`` joined on ``doc_id`` as the target.

    At most ``max_training_rows`` labelled documents are sampled by id hash, which bounds both the broadcast ids
    and the collected features. Labels other than 0 or 1, null ids and labels with no matching document are ignored.
    Duplicate rows count once, and conflicting labels resolve to the minimum. With no training examples,
    every text scores 0.5.
    """
    valid_labels = labels.filter(col(label_col).isin(0, 1)).dropna(subset="doc_id")
    valid_labels = valid_labels.select(
        col("doc_id").cast("long"), col(label_col).cast("int")
    )
    doc_ids = select_texts_with_id(docs).select("doc_id").distinct().hint("merge")
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min(label_col).alias("label"))
        .join(doc_ids, "doc_id", "left_semi")
    )
    sampled_labels = (
        doc_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_training_rows)
    )
    texts = (
        select_texts_with_id(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .select("draw", "label", "text")
    )
    features_df = map_batches(
        texts, _extract_features, "draw long, label int, features array<double>"
    ).distinct()
    sample = features_df.orderBy("draw", "features").limit(max_training_rows).toArrow()
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return AdditiveModel.fit(
        feature_matrix, sample["label"].to_numpy(), boosting_params
    )


def with_quality_score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1 for the full text.

    Rows are scored independently, regardless of id or duplicates. Null text is treated as empty,
    and an empty input produces an empty output.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("double")
    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(pa.record_batch({"text": texts}) for texts in text_batches):
            yield pa.array(model.predict(text_features(batch["text"])))

    return docs.withColumn("score", score(document_text()))


def save_quality_model(spark: SparkSession, model: AdditiveModel, path: str) -> None:
    """Write the model's lookup tables as JSON."""
    files.write_json(spark, path, {"features": FEATURES, **model.to_json()})


def load_quality_model(spark: SparkSession, path: str) -> AdditiveModel:
    """Load a saved model, which must have been fitted on the current ``FEATURES``."""
    payload = files.read_json(spark, path, "the quality model")
    if tuple(payload["features"]) != FEATURES:
        raise ValueError(f"The model at {path} was fitted on other features.")
    return AdditiveModel.from_json(payload)
