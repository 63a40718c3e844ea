"""Inverted index segments and block-max WAND search (Broder et al., 2003; Ding and Suel, 2011).

A shard's segments are searched sequentially, using each query's current k-th best score as the
threshold. Cursors advance a segment at a time instead of a document at a time, so that NumPy can
vectorize the work. Pruning follows the three standard steps:

1. Sum the posting lists' upper bounds in order. The list at which the sum reaches the threshold is the
   pivot, and documents that occur only in earlier lists are never scored. With no pivot, skip the segment.
2. Bound each remaining document's score using its block maxima in the lists before the pivot.
3. Seek into those lists only for documents whose upper bound still reaches the threshold.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    lengths_to_offsets,
    find_run_starts,
    split_words,
)

SEGMENT_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<string>, doc_counts array<long>,"
    " postings binary, frequencies binary"
)
BLOCK_DOCS = 16
# A posting list is long if it contains at least 1 / LONG_LIST_SPACING of the segment's documents.
LONG_LIST_SPACING = 16

# The pivot is set where the upper bounds reach this fraction of the threshold. An earlier pivot keeps
# the results exact and gives the block maxima enough margin to prune most documents.
PIVOT_SHARE = 0.7

# Term scores are quantized to this unit so that sums are exact and ties don't depend on summation order.
SCORE_UNIT = 2.0**-28


@dataclass(frozen=True)
class Bm25:
    k1: float = 1.2
    b: float = 0.75


class QueryBatch(NamedTuple):
    """A batch of dictionary-encoded queries.

    The terms of query ``ids[i]`` are ``codes[offsets[i]:offsets[i + 1]]``, which index ``vocabulary`` and ``idf``.
    """

    ids: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array
    idf: np.ndarray


def build_segment(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Index up to 65,536 documents as one ``SEGMENT_SCHEMA`` row, with postings sorted by term, then document."""
    words = split_words(texts, ALPHANUMERIC_TRANSLATION)
    keys = words.codes.astype(np.int64) << 16 | words.owners()
    keys.sort()
    run_starts = find_run_starts(keys)
    frequencies = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts]
    array_columns = {
        "doc_ids": doc_ids,
        "lengths": np.diff(words.offsets),
        "terms": words.vocabulary,
        "doc_counts": np.bincount(keys >> 16, minlength=len(words.vocabulary)),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in array_columns.items()
    }
    row |= {
        "postings": [keys.astype("<u2").tobytes()],
        "frequencies": [frequencies.astype("<u4").tobytes()],
    }
    return pa.record_batch(row)


class Segment:
    """An index segment scored for one query batch using corpus-wide statistics.

    Short posting lists are cheaper to scan than to skip, so only long lists go before the pivot. Long
    lists are unpacked into dense per-document score arrays, which makes a seek a single lookup.
    """

    def __init__(
        self,
        row: pa.StructScalar,
        queries: QueryBatch,
        avg_doc_length: float,
        bm25: Bm25,
    ):
        self.doc_ids, doc_lengths, doc_counts = (
            row[n].values.to_numpy() for n in ("doc_ids", "lengths", "doc_counts")
        )
        term_codes = (
            pc.index_in(row["terms"].values, queries.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        is_query_term = np.repeat(term_codes >= 0, doc_counts)
        term_codes, doc_counts = (
            term_codes[term_codes >= 0],
            doc_counts[term_codes >= 0],
        )
        docs = np.frombuffer(row["postings"].as_buffer(), "<u2")[is_query_term]
        frequencies = np.frombuffer(row["frequencies"].as_buffer(), "<u4")[
            is_query_term
        ]
        length_norms = bm25.k1 * (1 - bm25.b + bm25.b * doc_lengths / avg_doc_length)
        scores = np.repeat(queries.idf[term_codes] * (bm25.k1 + 1), doc_counts)
        scores *= frequencies / (frequencies + length_norms[docs])
        scores = np.ceil(scores / SCORE_UNIT) * SCORE_UNIT

        # Assign list ids with long lists first, then by upper bound, so sorting a query's list ids gives that order.
        offsets = lengths_to_offsets(doc_counts)
        is_long = doc_counts * LONG_LIST_SPACING >= len(doc_lengths)
        upper_bounds = np.maximum.reduceat(scores, offsets[:-1])
        order = np.lexsort((upper_bounds, ~is_long))
        self._list_maxima = upper_bounds[order]
        self._list_of = np.full(len(queries.vocabulary), len(order))
        self._list_of[term_codes[order]] = np.arange(len(order))
        spans = list(map(slice, offsets[order].tolist(), offsets[order + 1].tolist()))
        self._docs, self._scores = (
            [values[span].tobytes() for span in spans] for values in (docs, scores)
        )

        n_long = np.count_nonzero(is_long)
        n_blocks = -(-len(doc_lengths) // BLOCK_DOCS)
        self._unpacked = np.zeros((n_long, n_blocks * BLOCK_DOCS))
        for dense_scores, span in zip(self._unpacked, spans):
            dense_scores[docs[span]] = scores[span]
        self._block_maxima = self._unpacked.reshape(n_long, n_blocks, BLOCK_DOCS).max(
            axis=2
        )

    def contenders(
        self, term_codes: np.ndarray, threshold: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the candidate documents that remain after pruning."""
        list_ids = np.sort(self._list_of[term_codes])
        n_long, n_present = list_ids.searchsorted(
            (len(self._unpacked), len(self._list_maxima))
        )
        cumulative_bounds = self._list_maxima[list_ids[:n_present]].cumsum()
        if not n_present or cumulative_bounds[-1] < threshold:
            return self.doc_ids[:0], np.empty(0)
        partial_scores = self._read(list_ids[n_long:n_present])
        if not threshold and len(self.doc_ids) > k:
            top_docs = np.argpartition(partial_scores, -k)[-k:]
            threshold = (
                partial_scores[top_docs] + self._seek(list_ids[:n_long], top_docs)
            ).min()
        pivot = cumulative_bounds[:n_long].searchsorted(PIVOT_SHARE * threshold)

        partial_scores += self._read(list_ids[pivot:n_long])
        block_thresholds = np.maximum(
            threshold - self._block_maxima[list_ids[:pivot]].sum(axis=0), SCORE_UNIT
        )
        docs = np.flatnonzero(
            partial_scores.reshape(-1, BLOCK_DOCS) >= block_thresholds[:, None]
        )
        return self.doc_ids[docs], partial_scores[docs] + self._seek(
            list_ids[:pivot], docs
        )

    def _read(self, list_ids: np.ndarray) -> np.ndarray:
        """Scan the given posting lists and sum their scores for every document."""
        indices = list_ids.tolist()
        totals = np.zeros(self._unpacked.shape[1])
        docs, scores = (
            b"".join([buffers[i] for i in indices])
            for buffers in (self._docs, self._scores)
        )
        np.add.at(
            totals, np.frombuffer(docs, "<u2").astype(np.intp), np.frombuffer(scores)
        )
        return totals

    def _seek(self, long_list_ids: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Sum the given posting lists' scores for ``docs``. For many documents, use a scan, which is cheaper."""
        if 8 * len(docs) > len(self.doc_ids):
            return self._read(long_list_ids)[docs]
        return self._unpacked.take(
            long_list_ids[:, None] * self._unpacked.shape[1] + docs
        ).sum(axis=0)


class ShardSearch:
    """Tracks the top ``k`` documents per query across visited segments, breaking ties by lower id."""

    def __init__(self, queries: QueryBatch, k: int):
        self._queries, self._k = queries, k
        self._scores = np.zeros((len(queries.ids), k))
        self._doc_ids = np.zeros((len(queries.ids), k), np.int64)

    def visit(self, segment: Segment) -> None:
        codes_per_query = np.split(self._queries.codes, self._queries.offsets[1:-1])
        for term_codes, top_scores, top_ids in zip(
            codes_per_query, self._scores, self._doc_ids
        ):
            doc_ids, scores = segment.contenders(term_codes, top_scores[-1], self._k)
            meets_threshold = scores >= top_scores[-1]
            if meets_threshold.any():
                scores = np.append(top_scores, scores[meets_threshold])
                doc_ids = np.append(top_ids, doc_ids[meets_threshold])
                top_indices = np.lexsort((doc_ids, -scores))[: self._k]
                top_scores[:], top_ids[:] = scores[top_indices], doc_ids[top_indices]

    def results(self) -> pa.RecordBatch:
        hits = np.nonzero(self._scores)
        columns = [self._queries.ids[hits[0]], self._doc_ids[hits], self._scores[hits]]
        return pa.record_batch(columns, ["query_id", "doc_id", "score"])
