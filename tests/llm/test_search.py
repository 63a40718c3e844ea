import math
from collections import Counter

import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.frames import read_table
from shelfcast.llm.search import build_index, build_query_batch, search
from shelfcast.llm.wand import Bm25, Segment, build_segment
from tests.llm.support import (
    extract_alphanumeric_words,
    create_documents_df,
    generate_text,
)
from tests.support import get_data_folder, collect_sorted_rows


def assert_matches_exact_search(
    actual, docs: list[tuple], query_rows: list[tuple], k: int
):
    doc_term_freqs = [
        (doc_id, Counter(extract_alphanumeric_words(text))) for doc_id, text in docs
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    avg_doc_length = sum(term_freqs.total() for _, term_freqs in doc_term_freqs) / len(
        docs
    )

    def bm25(query_terms: set[str], term_freqs: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / avg_doc_length)
        return math.fsum(
            math.log(1 + (len(docs) - doc_freqs[t] + 0.5) / (doc_freqs[t] + 0.5))
            * 2.2
            * term_freqs[t]
            / (term_freqs[t] + length_norm)
            for t in query_terms & term_freqs.keys()
        )

    expected = []
    for query_id, text in sorted(query_rows):
        query_terms = set(extract_alphanumeric_words(text))
        top_k = sorted(
            (-bm25(query_terms, term_freqs), doc_id)
            for doc_id, term_freqs in doc_term_freqs
        )[:k]
        expected += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    actual = collect_sorted_rows(actual)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def test_returns_exact_top_k_across_segments_and_batches(spark):
    texts = (
        [generate_text(i, 5 + i % 90) for i in range(900)]
        + [generate_text(1, 40)] * 30
        + [None, "", "?!", generate_text(2, 40_000)]
    )
    docs = [*enumerate(texts), (7, texts[7])]
    query_rows = [
        *docs[:910:45],
        *docs[930:934],
        (-1, "TA"),
        (-2, "unheard of"),
        (-3, "monel, shaos: ko ko"),
    ]
    index = build_index(
        create_documents_df(spark, [*docs, (None, "ta")]), segment_bytes=40_000
    )
    queries_df = create_documents_df(
        spark, [*query_rows, query_rows[0], (None, "ta")]
    ).withColumnRenamed("doc_id", "query_id")
    assert index.segments.count() > 6
    assert_matches_exact_search(
        search(index, queries_df, k=5, batch_terms=6000), docs, query_rows, k=5
    )


def test_returns_exact_top_k_on_sample_data(spark):
    folder = get_data_folder("sf0.01")
    docs = read_table(spark, folder, "documents").select("doc_id", "text").collect()
    assert_matches_exact_search(
        queries.find_similar_documents(spark, folder),
        docs,
        [d for d in docs if d[0] % 100 == 0],
        k=10,
    )


def test_score_upper_bounds_prune_documents_and_segments():
    texts = pa.array(
        ["common rare" if i % 100 == 0 else "common filler" for i in range(1000)]
    )
    batch = build_query_batch(
        pa.table({"query_id": [1, 1], "term": ["common", "rare"], "idf": [0.1, 5.0]})
    )
    segment = Segment(
        build_segment(pa.array(range(1000)), texts).to_struct_array()[0],
        batch,
        2.0,
        Bm25(),
    )
    assert list(segment.contenders(batch.codes, threshold=0.0, k=3)[0]) == list(
        range(0, 1000, 100)
    )
    assert len(segment.contenders(batch.codes, threshold=6.0, k=3)[0]) == 0


def test_returns_no_hits_without_matching_terms(spark):
    queries_df = create_documents_df(spark, [(1, "ta")]).withColumnRenamed(
        "doc_id", "query_id"
    )
    assert (
        search(build_index(create_documents_df(spark, [])), queries_df).collect() == []
    )
    index = build_index(
        create_documents_df(spark, [(1, None), (2, "other"), (3, "ta"), (4, "")]),
        segment_bytes=1,
    )
    assert collect_sorted_rows(search(index, queries_df), "doc_id") == [(3,)]
    assert search(index, queries_df.limit(0)).collect() == []
