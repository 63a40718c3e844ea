"""Document quality scoring with an additive model that uses only text features."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.additive_model import AdditiveModel, AdditiveSettings, fit_additive
from shelfcast.llm.text_features import FEATURES, TextFeatureExtractor
from shelfcast.llm.words import iter_text_slices
from shelfcast.session import broadcast_if_small


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the holdout set, a deterministic third of ids reserved for evaluation."""
    return F.coalesce(
        F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 100_000,
    settings: AdditiveSettings = AdditiveSettings(),
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from document ``text``, joining on ``doc_id``.

    Training uses the features of at most ``max_training_rows`` labelled documents, sampled by id
    hash. Null labels, ids with conflicting labels and labels without a matching document are ignored, and
    duplicate rows count once. If there are no labels, every text scores 0.5.
    """
    labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    ).groupBy("doc_id")
    labels = labels.agg(F.avg("quality").alias("label")).filter(
        F.col("label").isin(0, 1)
    )
    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_training_rows
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, max_training_rows), "doc_id"
    )

    @F.arrow_udf("array<double>")
    def features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in _extract_features(batches):
            yield pa.FixedSizeListArray.from_arrays(
                features.ravel(), len(FEATURES)
            ).cast(pa.list_(pa.float64()))

    doc_features = labelled_docs.select(
        "doc_id", "label", features_udf(F.col("text").cast("string")).alias("features")
    )
    training_data = (
        doc_features.groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
    )
    training_data = training_data.sort_by("doc_id")
    features = (
        training_data["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive(features, training_data["label"].to_numpy(), settings)


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Return the probability that the full text is high quality. Null is scored as an empty string."""

    @F.arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in _extract_features(batches):
            yield pa.array(model.probabilities(features))

    return score_udf(text.cast("string"))


def with_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` columns. ``predicted`` is 1 if the score is at least 0.5."""
    scored = docs.withColumn("score", quality_score(F.col("text"), model))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
    return docs.filter(quality_score(F.col("text"), model) >= threshold)


def _extract_features(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    extractor = TextFeatureExtractor()
    for texts in batches:
        for row_slice in iter_text_slices(texts):
            yield extractor.measure(texts[row_slice].to_pylist())
