"""Exact top-k BM25 search over a sharded inverted index.

Documents are indexed within their input partitions, so postings are never shuffled and frequent terms
cause no skew. Document frequencies and the mean document length are aggregated across all shards, which
makes scores comparable: merging the per-shard top-k results gives the exact global top-k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import materialize
from shelfcast.llm.wand import (
    SEGMENT_SCHEMA,
    Bm25,
    QueryBatch,
    Segment,
    ShardSearch,
    build_segment,
)
from shelfcast.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    find_run_starts,
    split_words,
    iter_text_slices,
)
from shelfcast.session import new_scratch_path

HITS_SCHEMA = "query_id long, doc_id long, score double"


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index: materialized ``segments``, per-term ``doc_count`` in ``terms``, and corpus totals."""

    segments: DataFrame
    terms: DataFrame
    n_docs: int
    n_words: int


def build_index(docs: DataFrame, segment_bytes: int = 16 << 20) -> SearchIndex:
    """Index the full ``text`` of every row, in segments of about ``segment_bytes`` of text.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A null text
    is treated as an empty document, and rows with duplicate ids are indexed separately. Rows with a null
    ``doc_id`` are dropped, and other columns are ignored.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            *full_slices, last_slice = iter_text_slices(batch["text"], segment_bytes)
            yield from (
                build_segment(*batch[row_slice].columns) for row_slice in full_slices
            )
            pending = [batch[last_slice]]
        yield from (build_segment(*batch.columns) for batch in pending)

    segments = _select_texts(docs, "doc_id").mapInArrow(index_partition, SEGMENT_SCHEMA)
    segments = materialize(segments, "segments", maxRecordsPerFile="4")
    doc_counts = segments.select(F.inline(F.arrays_zip("terms", "doc_counts"))).toDF(
        "term", "doc_count"
    )
    terms = materialize(
        doc_counts.groupBy("term").agg(F.sum("doc_count").alias("doc_count")), "terms"
    )
    doc_lengths = segments.select(F.explode("lengths").alias("length"))
    n_docs, n_words = doc_lengths.agg(F.count("*"), F.sum("length")).first()
    return SearchIndex(segments, terms, n_docs, n_words or 0)


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    batch_terms: int = 500_000,
) -> DataFrame:
    """Return the top ``k`` documents for each ``(query_id, text)`` as ``(query_id, rank, doc_id, score)``.

    A query is the set of distinct terms in its full text, each with IDF ``ln(1 + (N - n + 0.5) / (n + 0.5))``.
    Only documents that match a term are returned, so a null or empty query returns no rows. Ties are broken by
    ascending ``doc_id``. Rows with the same ``query_id`` form one query, and rows with a null one are dropped.

    Queries are broadcast to the shards in batches of about ``batch_terms`` terms to limit the
    broadcast size. Each batch scans the index once.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    idf = F.log1p(
        (index.n_docs - F.col("doc_count") + 0.5) / (F.col("doc_count") + 0.5)
    )
    terms = (
        _select_texts(queries, "query_id")
        .mapInArrow(_extract_query_terms, "query_id long, term string")
        .distinct()
    )
    terms = materialize(
        terms.join(index.terms, "term").select("query_id", "term", idf.alias("idf")),
        "queries",
    )

    n_batches = math.ceil(terms.count() / batch_terms)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    )
    hits_path = new_scratch_path(spark, "hits")
    for batch_id in range(n_batches):
        batch = terms.filter(
            F.pmod(F.xxhash64("query_id"), F.lit(n_batches)) == batch_id
        )
        query_broadcast = spark.sparkContext.broadcast(
            build_query_batch(batch.toArrow())
        )
        hits = _search_shards(index, query_broadcast, k, bm25).select(
            "query_id", rank.alias("rank"), "doc_id", "score"
        )
        hits.filter(F.col("rank") <= k).write.mode("append").parquet(hits_path)
        query_broadcast.destroy()
    schema = "query_id long, rank int, doc_id long, score double"
    return (
        spark.read.schema(schema).parquet(hits_path)
        if n_batches
        else spark.createDataFrame([], schema)
    )


def build_query_batch(terms: pa.Table) -> QueryBatch:
    """Build a ``QueryBatch`` from ``(query_id, term, idf)`` rows."""
    terms = terms.sort_by("query_id")
    query_ids = terms["query_id"].to_numpy()
    encoded_terms = terms["term"].combine_chunks().dictionary_encode()
    term_ids = encoded_terms.indices.to_numpy()
    starts = find_run_starts(query_ids)
    idf = np.zeros(len(encoded_terms.dictionary))
    idf[term_ids] = terms["idf"].to_numpy()
    return QueryBatch(
        query_ids[starts],
        np.append(starts, len(term_ids)),
        term_ids,
        encoded_terms.dictionary,
        idf,
    )


def _search_shards(
    index: SearchIndex, queries: Broadcast, k: int, bm25: Bm25
) -> DataFrame:
    avg_doc_length = index.n_words / index.n_docs

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = ShardSearch(queries.value, k)
        for batch in batches:
            for row in batch.to_struct_array():
                searcher.visit(Segment(row, queries.value, avg_doc_length, bm25))
        yield searcher.results()

    return index.segments.mapInArrow(search_shard, HITS_SCHEMA)


def _select_texts(df: DataFrame, id_col: str) -> DataFrame:
    return df.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long"), F.col("text").cast("string")
    )


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            words = split_words(batch["text"][row_slice], ALPHANUMERIC_TRANSLATION)
            query_ids = batch["query_id"][row_slice].take(words.owners())
            yield pa.record_batch(
                {"query_id": query_ids, "term": words.vocabulary.take(words.codes)}
            )
