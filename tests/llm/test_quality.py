import zlib

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.additive_model import AdditiveSettings, fit_additive
from shelfcast.llm.frames import read_table
from shelfcast.llm.quality import (
    drop_low_quality,
    fit_quality,
    is_held_out,
    with_quality,
)
from tests.llm.support import create_documents_df, generate_words, generate_text
from tests.support import get_data_folder, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_learning_an_interaction_requires_pairwise_terms():
    features = np.random.default_rng(7).normal(size=(4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def holdout_accuracy(model) -> float:
        return np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:])

    pairwise_model = fit_additive(
        features[:3000], labels[:3000], AdditiveSettings(n_pairs=1)
    )
    assert (
        pairwise_model.terms[-1].features == (1, 3)
        and holdout_accuracy(pairwise_model) > 0.93
    )
    assert (
        holdout_accuracy(
            fit_additive(features[:3000], labels[:3000], AdditiveSettings(n_pairs=0))
        )
        < 0.6
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    folder = get_data_folder("sf0.01")
    labels_df = read_table(spark, folder, "labels")
    scored_pdf = (
        queries.score_document_quality(spark, folder)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert list(scored_pdf["held_out"]) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scored_pdf["doc_id"]
    ]
    held_out_pdf = scored_pdf[scored_pdf["held_out"]].dropna()
    assert (held_out_pdf["predicted"] == held_out_pdf["quality"]).groupby(
        held_out_pdf["quality"]
    ).mean().min() > 0.85

    flipped_label = F.when(
        is_held_out(F.col("doc_id")), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = read_table(spark, folder, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rescored_df = queries.score_document_quality(spark, str(tmp_path))
    assert collect_sorted_rows(rescored_df, "doc_id", "score") == sorted(
        zip(scored_pdf["doc_id"], scored_pdf["score"])
    )


def test_scores_edge_cases_and_drops_low_quality_documents(spark):
    # Synthetic text; every other document is deliberately corrupted.
    texts = [
        generate_text(i, 60) if i % 2 else "### ".join(generate_words(i, 60))
        for i in range(120)
    ]
    labels = [
        *((i, i % 2) for i in range(120)),
        (0, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (999, 0),
    ]
    model = fit_quality(
        create_documents_df(spark, [*enumerate(texts)] * 2),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        100,
    )

    edge_cases_df = create_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, generate_text(500, 80_000)),
            (None, texts[0]),
            (4, "😀"),
            (4, "😀"),
        ],
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            with_quality(edge_cases_df, model), "doc_id", "score"
        )
    ]
    assert (
        all(0 < score < 1 for score in scores)
        and scores[1] == scores[2]
        and scores[4] == scores[5]
    )
    assert scores[0] < 0.5 < scores[3]
    filtered_df = drop_low_quality(edge_cases_df, model)
    assert filtered_df.dtypes == edge_cases_df.dtypes and filtered_df.count() == sum(
        score >= 0.5 for score in scores
    )


def test_model_fit_on_empty_data_accepts_all_documents(spark):
    model = fit_quality(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        with_quality(create_documents_df(spark, [(1, "text")]), model),
        "score",
        "predicted",
    ) == [(0.5, 1)]
    assert with_quality(create_documents_df(spark, []), model).collect() == []
