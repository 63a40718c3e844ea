"""Pack tokenised documents into training sequences with little padding.

A document is split only when it exceeds the sequence length. Spark counts the pieces by size, a plan is
fitted to that histogram, and each piece is assigned to a sequence by its rank among pieces of the same size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import materialize
from shelfcast.llm.packing_plan import PackingPattern, plan_packing
from shelfcast.llm.token_ids import TextEncoder
from shelfcast.llm.words import TOKENISED_BYTES, lengths_to_offsets, iter_text_slices


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = 2048
) -> DataFrame:
    """Split documents with ``tokenize_into_pieces`` and assign the pieces to sequences with ``pack_pieces``."""
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_file, end_id, max_tokens), max_tokens
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = 2048
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and split the ids into pieces of at most ``max_tokens``.

    Returns ``(doc_id, start, length, doc_tokens, token_ids)``, where ``token_ids`` holds little-endian
    unsigned 32-bit ids. ``tokenizer_file`` is in the ``tokenizers`` JSON format. Every row is treated as a
    document, even if its id is null or duplicated. A null or empty ``text`` yields only the end id. Other
    columns are ignored.
    """
    encoder = TextEncoder(tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"], TOKENISED_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    encoder.encode(batch["text"][rows]),
                    end_id,
                    max_tokens,
                )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, token_ids binary",
    )


def pack_pieces(
    pieces: DataFrame, max_tokens: int = 2048, n_sizes: int = 512, max_depth: int = 3
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within that sequence. Both start at 0 and leave no gaps.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` of 1 to ``max_tokens``; other columns are
    passed through. Lengths are rounded up to one of ``n_sizes`` size buckets for the plan, which combines up
    to ``max_depth`` of them. Duplicate pieces are each packed, and partitioning does not change the result.
    """
    n_sizes = min(n_sizes, max_tokens)
    pieces = pieces.drop("sequence_id", "offset")
    indexed = pieces.select(
        F.monotonically_increasing_id().alias("piece_no"), F.struct("*").alias("piece")
    )
    indexed = materialize(indexed, "pieces")

    size = F.ceil(F.col("length") * n_sizes / max_tokens)
    length_error = F.raise_error(f"the length of a piece must be 1 to {max_tokens}")
    bucketed = indexed.select("piece_no", "piece.doc_id", "piece.start", "piece.length")
    bucketed = bucketed.withColumn(
        "size",
        F.when(F.col("length").between(1, max_tokens), size).otherwise(length_error),
    )
    histogram = np.zeros(n_sizes + 1, np.int64)
    for row in bucketed.groupBy("size").count().collect():
        histogram[row["size"]] = row["count"]
    slots = _build_slots(pieces.sparkSession, plan_packing(histogram, max_depth))

    assigned = (
        _rank_within_size(bucketed, histogram)
        .join(F.broadcast(slots), "size")
        .filter("first_rank <= rank AND rank < end_rank")
    )
    assigned = assigned.withColumn(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) div each")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    offset = F.sum("length").over(sequence_window) - F.col("length")
    positions = assigned.select("piece_no", "sequence_id", offset.alias("offset"))
    return indexed.join(positions.hint("shuffle_hash"), "piece_no").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, max_tokens: int = 2048
) -> DataFrame:
    """Build ``(sequence_id, doc_ids, lengths, token_ids)`` from ``pack_documents`` output, padded to ``max_tokens``."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.rpad(
                concatenated_ids, 4 * max_tokens, F.lit(pad_id.to_bytes(4, "little"))
            ).alias("token_ids"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, end_id: int, max_tokens: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy()
    tokens = np.insert(token_ids.values.to_numpy(), offsets[1:], end_id).astype("<u4")
    doc_tokens = np.diff(offsets).astype(np.int64) + 1
    n_pieces = -(-doc_tokens // max_tokens)
    doc_idx = np.repeat(np.arange(len(doc_ids)), n_pieces)
    start = (
        np.arange(len(doc_idx)) - lengths_to_offsets(n_pieces)[doc_idx]
    ) * max_tokens
    length = np.minimum(doc_tokens[doc_idx] - start, max_tokens)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(4 * length).astype(np.int32)),
        pa.py_buffer(tokens),
    ]
    return pa.record_batch(
        [
            doc_ids.take(doc_idx),
            start,
            length,
            doc_tokens[doc_idx],
            pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        ],
        ["doc_id", "start", "length", "doc_tokens", "token_ids"],
    )


def _rank_within_size(bucketed: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank the pieces of each size from 0, as the salted group's offset plus the position within that group.

    A size with n pieces is salted into about sqrt(n) groups, so both windows have O(sqrt(n)) rows per partition.
    """
    n_groups = F.lit(np.ceil(np.sqrt(histogram)).astype(np.int64))[
        F.col("size").cast("int")
    ]
    bucketed = bucketed.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "start"), n_groups)
    )
    group_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("group")
    ) - F.col("count")
    groups = (
        bucketed.groupBy("size", "group")
        .count()
        .select("size", "group", group_offset.alias("earlier"))
    )
    group_window = Window.partitionBy("size", "group").orderBy(
        "doc_id", "start", "length", "piece_no"
    )
    rank = F.col("earlier") + F.row_number().over(group_window) - 1
    return bucketed.join(groups, ["size", "group"]).withColumn("rank", rank)


def _build_slots(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Map each size's rank ranges to sequences. The row count is bounded by the number of sizes alone."""
    slots, next_rank, next_sequence = [], {}, 0
    for sizes, repeats in patterns:
        for size, per_sequence in sizes.items():
            first_rank = next_rank.get(size, 0)
            next_rank[size] = first_rank + per_sequence * repeats
            slots.append(
                (size, first_rank, next_rank[size], per_sequence, next_sequence)
            )
        next_sequence += repeats
    columns = list(np.array(slots, np.int64).reshape(-1, 5).T)
    return spark.createDataFrame(
        pa.table(columns, ["size", "first_rank", "end_rank", "each", "first_sequence"])
    )
