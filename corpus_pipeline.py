"""Corpus pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Empty input produces empty output; each stage
documents how it handles nulls and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.frames import read_table, materialize
from shelfcast.llm.minhash_dedup import ChosenPathSettings, drop_near_duplicates
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.pii import redact_pii
from shelfcast.llm.quality import drop_low_quality
from shelfcast.llm.queries import (
    BYTE_TOKENIZER,
    END_OF_DOCUMENT,
    ids_checksum,
    train_quality_model,
    resolve_tokenizer_path,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality model trained on the labels in ``sf_dir``.

    Rows are scored independently, and null text is treated as empty.
    """
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Rows with no words or a null id are always kept."""
    return drop_near_duplicates(
        docs, ChosenPathSettings(shingle_words=5, threshold=0.8)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return redact_pii(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in the packed sequences.

    Every input row is packed, and null text is treated as empty.
    """
    return pack_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT
    ).select("*", ids_checksum())


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
