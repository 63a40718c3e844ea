import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import queries
from shelfcast.llm.frames import read_table
from shelfcast.llm.packing import (
    pack_documents,
    pack_pieces,
    assemble_sequences,
    tokenize_into_pieces,
)
from shelfcast.llm.packing_plan import (
    iter_exact_combinations,
    plan_packing,
    solve_repeats,
)
from tests.llm.support import create_documents_df, generate_text
from tests.support import get_data_folder, collect_sorted_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  b   c\n\n d \n",
    "it's  's\té  x　 \x1c y",
    "a<|endoftext|> b",
    "😀 中文 ",
]
EDGE_CASE_TEXTS += [
    "~ ~~ ~",
    "да  нет é à \x85 x",
    f"short {'long' * 400} short",
    " " * 900 + "x",
]


def assert_contiguous_packing(pieces, max_tokens: int):
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= max_tokens
    )
    return end_offsets.total() / (len(end_offsets) * max_tokens)


def test_repeat_counts_satisfy_least_squares_optimality_conditions():
    combinations = np.array(list(iter_exact_combinations(40, 3, 40)))
    assert len(combinations) == round(43**2 / 12) and set(
        combinations.sum(axis=1)
    ) == {40}
    histogram = np.append(0, np.random.default_rng(8).integers(0, 1000, 40))
    repeats = solve_repeats(combinations, histogram)
    matrix = np.array([np.bincount(sizes, minlength=41)[1:] for sizes in combinations])
    neg_gradient = matrix @ (histogram[1:] - repeats @ matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-2
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-2
    )


@pytest.mark.parametrize("scale", [0, 1, 50, 10**9])
def test_plan_uses_each_piece_exactly_once(scale):
    histogram = np.append(0, np.random.default_rng(9).integers(0, 3, 64)) * scale
    packed_counts = Counter()
    for sizes, repeats in plan_packing(histogram):
        assert repeats > 0 and sum(sizes.elements()) <= 64
        packed_counts.update({size: count * repeats for size, count in sizes.items()})
    assert [packed_counts[size] for size in range(65)] == list(histogram)


@pytest.mark.parametrize("common", [4, 8, 16])
def test_plan_is_efficient_with_skewed_lengths(common):
    histogram = np.append(0, np.full(64, 100))
    histogram[common] += 20_000
    n_sequences = sum(repeats for _, repeats in plan_packing(histogram))
    assert histogram @ np.arange(65) > 0.995 * 64 * n_sequences


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, name):
    path = queries.resolve_tokenizer_path(name)
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), path, end_id=1
    )
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in EDGE_CASE_TEXTS], add_special_tokens=False
    )
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for _, ids in collect_sorted_rows(pieces_df, "doc_id", "token_ids")
    ]
    assert actual == [[*encoding.ids, 1] for encoding in encodings]


def test_packed_sequences_preserve_all_document_tokens(spark):
    path = queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 20_000),
                *(generate_text(i, i % 50) for i in range(200)),
            ]
        )
    )
    rows += [rows[20]] * 60 + [(None, "no id")]
    packed_df = pack_documents(
        create_documents_df(spark, rows), path, end_id=1, max_tokens=128
    )
    pieces = packed_df.collect()
    assert assert_contiguous_packing(pieces, 128) > 0.97

    sequences = {
        row[0]: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df, 0, 128).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {128}
    actual = Counter(
        (
            piece.doc_id,
            piece.start + pos,
            sequences[piece.sequence_id][piece.offset + pos],
        )
        for piece in pieces
        for pos in range(piece.length)
    )
    encode = Tokenizer.from_file(path).encode
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate([*encode(text or "").ids, 1])
    )


def test_packing_of_skewed_lengths_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0L AS start", "IF(id % 3 = 0, id % 64 + 1, 16) AS length"
    )
    single_partition, multi_partition = (
        sorted(pack_pieces(pieces_df.repartition(n), 64).collect()) for n in (1, 5)
    )
    assert (
        single_partition == multi_partition
        and len(single_partition) == 3000
        and assert_contiguous_packing(single_partition, 64) > 0.99
    )


def test_packs_sample_data_with_minimal_padding(spark):
    folder = get_data_folder("sf0.01")
    encode = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    ).encode
    tokens_by_doc = {
        doc.doc_id: [*encode(doc.text).ids, 1]
        for doc in read_table(spark, folder, "documents").collect()
    }
    pieces = queries.compute_packing_layout(spark, folder).collect()
    assert assert_contiguous_packing(pieces, 2048) > 0.99
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )


def test_empty_input_returns_no_rows(spark):
    path = queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    assert (
        pack_documents(create_documents_df(spark, []), path, end_id=1).collect() == []
    )
