"""Queries that run each corpus operator on a full table in a data directory, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.additive_model import AdditiveModel
from shelfcast.llm.chat import (
    ChatTemplate,
    format_chats,
    extract_trainable_text,
    parse_turns,
)
from shelfcast.llm.embedding_dedup import find_embedding_duplicates
from shelfcast.llm.frames import read_table
from shelfcast.llm.html_extraction import extract_main_text
from shelfcast.llm.license_scan import scan_licenses
from shelfcast.llm.minhash_dedup import ChosenPathSettings, near_duplicates
from shelfcast.llm.packing import pack_pieces, tokenize_into_pieces
from shelfcast.llm.pii import with_pii_spans
from shelfcast.llm.pii_labelers import BASE_KINDS, KINDS
from shelfcast.llm.quality import fit_quality, is_held_out, with_quality
from shelfcast.llm.search import build_index, search
from shelfcast.llm.sentence_pieces import PieceModel

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def extract_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    return extract_main_text(
        read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    )


def find_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each vector's same-label matches (cosine similarity >= 0.93) and its duplicate group."""
    return find_embedding_duplicates(read_table(spark, sf_dir, "embeddings"))


def detect_document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licenses that each document references or quotes."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def find_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a Jaccard similarity of at least 0.8."""
    return near_duplicates(
        read_table(spark, sf_dir, "documents"), ChosenPathSettings(shingle_words=2)
    )


def train_quality_model(docs: DataFrame, sf_dir: str) -> AdditiveModel:
    """Train a quality model on ``docs`` using the labels in ``sf_dir``, excluding the holdout set."""
    labels = read_table(docs.sparkSession, sf_dir, "labels")
    return fit_quality(docs, labels.filter(~is_held_out(F.col("doc_id"))))


def score_document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = is_held_out(F.col("doc_id")).alias("held_out")
    return with_quality(docs, train_quality_model(docs, sf_dir)).select(
        "doc_id", held_out, "score", "predicted"
    )


def find_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for each document whose id is divisible by 100."""
    docs = read_table(spark, sf_dir, "documents")
    queries = docs.filter(F.col("doc_id") % 100 == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return search(build_index(docs), queries, k=10)


def compute_packing_layout(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in packed 2,048-token sequences, with a checksum of its token ids."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.select("doc_id", "start", "length", ids_checksum(), "doc_tokens")
    )


def ids_checksum() -> Column:
    return F.crc32("token_ids").alias("ids_crc32")


def tokenize_documents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and check whether decoding restores the original text."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = read_table(spark, sf_dir, "documents").withColumn(
        "token_ids", model.encode(F.col("text"))
    )
    round_trips = model.decode(F.col("token_ids")) == F.coalesce("text", F.lit(""))
    n_tokens = F.size("token_ids").cast("long")
    return encoded.select(
        "doc_id",
        "token_ids",
        n_tokens.alias("n_tokens"),
        round_trips.alias("round_trips"),
    )


def format_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as training text, split into segments with loss mask flags."""
    return format_chats(read_table(spark, sf_dir, "conversations"))


def compute_chat_digests(
    formatted_chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_chats`` and hash each conversation's turns and trainable text.

    SHA-256 digests cannot be merged, so multi-part conversations are reassembled before hashing.
    Single-part conversations are hashed before the shuffle.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parts = formatted_chats.withColumn(
        "turns", parse_turns(F.col("text"), template)
    ).withColumns(
        {
            "transcript": F.array_join(lines, ""),
            "learned": extract_trainable_text(F.col("segments"), template),
        }
    )

    def compute_digest(col_name: str) -> Column:
        single_part_digest = F.max(F.when(F.col("n_parts") == 1, F.sha2(col_name, 256)))
        collected_parts = F.collect_list(
            F.when(F.col("n_parts") > 1, F.struct("part", col_name))
        )
        return F.coalesce(
            single_part_digest,
            F.sha2(F.array_join(F.sort_array(collected_parts)[col_name], ""), 256),
        )

    return parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        compute_digest("transcript").alias("turns_sha256"),
        F.sum(F.length("learned")).alias("loss_chars"),
        compute_digest("learned").alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sum("n_out_of_order").alias("n_out_of_order"),
        F.bool_or("is_complete").alias("is_complete"),
    )


def detect_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, along with per-kind counts and a digest of its base spans."""
    docs_with_spans = with_pii_spans(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    docs_with_spans = docs_with_spans.withColumn(
        "base", F.filter("pii_spans", lambda span: span["is_base"])
    )
    return docs_with_spans.select(
        "doc_id",
        *(
            F.size(_filter_by_kind("base", kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("pii_spans").alias("spans"),
    )


def _filter_by_kind(spans_col: str, kind: str) -> Column:
    return F.filter(spans_col, lambda span: span["kind"] == kind)


def _format_spans(spans_col: str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, ordered by kind and then start."""
    ordered_spans = F.concat(*(_filter_by_kind(spans_col, kind) for kind in KINDS))
    entries = F.transform(
        ordered_spans,
        lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
    )
    return F.array_join(entries, ",")
