import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfcast.llm import queries
from shelfcast.llm.frames import read_table
from shelfcast.llm.sentence_pieces import PieceModel
from shelfcast.llm.viterbi import PrefixViterbi
from tests.llm.support import create_documents_df, generate_text
from tests.support import get_data_folder, collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(queries.resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


def test_unigram_segmentation_is_optimal_and_scores_each_prefix_once():
    rng = random.Random(10)
    words = sorted(
        "".join(letters) for n in range(1, 7) for letters in product("abc", repeat=n)
    )
    scores = {
        word: -rng.uniform(1, 6)
        for word in words
        if len(word) == 1 or rng.random() < 0.1
    }

    def best_score(word: str) -> float:
        split_scores = [
            scores[word[:n]] + best_score(word[n:])
            for n in range(1, len(word) + 1)
            if word[:n] in scores
        ]
        return max(split_scores, default=0.0)

    viterbi = PrefixViterbi(scores, merges=False)
    for word, pieces in zip(words, viterbi.segment(words), strict=True):
        assert "".join(pieces) == word and sum(
            map(scores.get, pieces)
        ) == pytest.approx(best_score(word))
    assert viterbi.nodes_scored == len(words)


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, model, library):
    rng = random.Random(11)
    texts = [
        None,
        "",
        " ",
        "  a  b ",
        " " * 37 + "x",
        "\r\n\t\x00",
        "<s>😀𝔘 中文</s><0x41>",
        "a" * 3000,
        "=" * 99,
    ]
    texts += ["".join(rng.choices("the rain=-.1\né ", k=60)) for _ in range(300)] + [
        generate_text(1, 50_000)
    ] * 2
    encoded_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.encode(F.col("text")).alias("ids")
    )
    actual = collect_sorted_rows(
        encoded_df.withColumn("text", model.decode(F.col("ids")))
    )
    assert actual == [
        (doc_id, library.encode(text or ""), text or "")
        for doc_id, text in enumerate(texts)
    ]


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    token_ids = library.encode("word")
    cases = [
        (None, ""),
        ([], ""),
        ([1, *token_ids, 2], "word"),
        ([*token_ids, None, 10**6], "word ⁇  ⁇ "),
        ([258], "�"),
    ]
    cases_df = spark.createDataFrame(cases, "ids array<int>, expected string")
    assert cases_df.filter(
        model.decode(F.col("ids")) == F.col("expected")
    ).count() == len(cases)
    assert (
        create_documents_df(spark, [])
        .select(model.decode(model.encode(F.col("text"))))
        .collect()
        == []
    )


def test_token_ids_match_sentencepiece_on_sample_data(spark, library):
    folder = get_data_folder("sf0.01")
    tokens_by_doc = {
        doc.doc_id: library.encode(doc.text)
        for doc in read_table(spark, folder, "documents").collect()
    }
    expected = sorted(
        (doc_id, token_ids, len(token_ids), True)
        for doc_id, token_ids in tokens_by_doc.items()
    )
    assert (
        sorted(map(tuple, queries.tokenize_documents(spark, folder).collect()))
        == expected
    )
