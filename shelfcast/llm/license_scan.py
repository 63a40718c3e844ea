"""Licence notice detection using an exact set-similarity join between text blocks and templates.

A token is a word bigram, and a block matches a template if it contains enough of the template's tokens.
Blocks are overlapping word windows, so matching does not depend on line wrapping. Tokens are ordered by
ascending corpus frequency, and the prefix, length and positional filters of Xiao et al. (2008) prune
candidates without false negatives.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.frames import materialize
from shelfcast.llm.license_templates import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from shelfcast.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    Words,
    split_words,
    iter_text_slices,
)
from shelfcast.session import broadcast_if_small

SCANNED_SCHEMA = (
    "doc_id long, n_words long, places array<struct<start: long, label: string>>,"
    " blocks array<struct<block_start: long, tokens: array<int>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect the licences in each row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. ``n_base``
    counts the occurrences of ``phrases``, ``first_word`` and ``last_word`` are their minimum and maximum
    start offsets, and ``base_labels`` lists their labels. ``labels`` adds the labels of templates whose
    containment in a block is at least ``threshold``, and ``score`` is the highest such containment, or 0.

    A null or empty ``text`` has no words and no labels. Every row gets its own result, even if its
    ``doc_id`` is null or duplicated. Templates tied for best match all count. Other columns are ignored.
    """
    scanned = materialize(_scan_documents(docs, templates, phrases), "license-blocks")
    matches = _containment_join(scanned, templates, threshold)
    family_matches = matches.groupBy("row_no", "block_start", "family").agg(
        F.max("containment").alias("best"),
        F.collect_set(F.struct("containment", "label")).alias("rivals"),
    )
    best_matches = F.filter(
        "rivals", lambda candidate: candidate["containment"] == F.col("best")
    )
    doc_matches = family_matches.select("row_no", F.inline(best_matches)).groupBy(
        "row_no"
    )
    doc_matches = doc_matches.agg(
        F.collect_set("label").alias("matched"), F.max("containment").alias("score")
    )
    return scanned.join(doc_matches, "row_no", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        _format_labels(F.col("places.label")).alias("base_labels"),
        _format_labels(
            F.concat("places.label", F.coalesce("matched", F.array()))
        ).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the ``(doc_id, block_start, template_no, label, containment)`` matches used by ``scan_licenses``."""
    matches = _containment_join(
        materialize(_scan_documents(docs, templates, {}), "license-blocks"),
        templates,
        threshold,
    )
    return matches.select(
        "doc_id", "block_start", "template_no", "label", "containment"
    )


def block_stride(templates: Sequence[LicenseTemplate]) -> int:
    """Return the block stride in words. Blocks span two strides, so any notice fits in one, with insertions."""
    return 8 + max((len(_tokenize(template.text)) for template in templates), default=0)


def _containment_join(
    scanned: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    blocks = scanned.select("row_no", "doc_id", F.inline("blocks"))
    token_ids = _build_token_index(templates)
    frequency = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    rank = np.argsort(
        np.argsort(
            [frequency.get(token, 0) for token in token_ids.values()], kind="stable"
        )
    )

    prefixes = []
    for template_no, (label, family, text) in enumerate(templates):
        template_tokens = sorted(
            {int(rank[token_ids[bigram]]) for bigram in pairwise(_tokenize(text))}
        )
        required_overlap = math.ceil(
            Fraction(threshold).limit_denominator(1_000_000) * len(template_tokens)
        )
        for position, token in enumerate(
            template_tokens[: len(template_tokens) - required_overlap + 1]
        ):
            prefixes.append(
                (
                    token,
                    position,
                    template_no,
                    label,
                    family,
                    template_tokens,
                    required_overlap,
                )
            )
    schema = "token int, place int, template_no int, label string, family string, wanted array<int>, needed int"
    prefix_index = broadcast_if_small(
        scanned.sparkSession.createDataFrame(prefixes, schema), len(prefixes)
    )

    min_overlap = min((prefix[-1] for prefix in prefixes), default=1)
    ranks = F.lit(rank.astype(np.int32))
    blocks = blocks.where(F.size("tokens") >= min_overlap)
    blocks = blocks.withColumn(
        "tokens", F.sort_array(F.transform("tokens", lambda token: ranks[token]))
    )
    prefix = F.slice("tokens", 1, F.size("tokens") - min_overlap + 1)
    candidates = blocks.select(
        "*", F.posexplode(prefix).alias("position", "token")
    ).join(prefix_index, "token")

    passes_length_filter = F.size("tokens") >= F.col("needed")
    max_overlap = F.least(
        F.size("tokens") - F.col("position"), F.size("wanted") - F.col("place")
    )
    shared_tokens = F.array_intersect("tokens", "wanted")
    is_first_shared_token = F.array_min(shared_tokens) == F.col("token")
    return (
        candidates.where(passes_length_filter & (max_overlap >= F.col("needed")))
        .where(is_first_shared_token & (F.size(shared_tokens) >= F.col("needed")))
        .withColumn("containment", F.size(shared_tokens) / F.size("wanted"))
    )


def _scan_documents(
    docs: DataFrame, templates: Sequence[LicenseTemplate], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract phrase matches and blocks in one pass. Tokens not in any template cannot match and are omitted."""
    schema = to_arrow_schema(StructType.fromDDL(SCANNED_SCHEMA))
    token_ids = _build_token_index(templates)
    stride = block_stride(templates)
    phrase_labels = {_tokenize(phrase): label for phrase, label in phrases.items()}

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                words = split_words(batch["text"][rows], ALPHANUMERIC_TRANSLATION)
                n_words = np.diff(words.offsets)
                phrase_matches, blocks = [[] for _ in n_words], [{} for _ in n_words]
                for row, start, label in _find_occurrences(words, phrase_labels):
                    phrase_matches[row].append((start, label))
                for row, start, token in _find_occurrences(words, token_ids):
                    for block in (max(start // stride - 1, 0), start // stride):
                        blocks[row].setdefault(block * stride, set()).add(token)
                blocks = [
                    [(start, list(tokens)) for start, tokens in doc_blocks.items()]
                    for doc_blocks in blocks
                ]
                yield pa.record_batch(
                    [batch["doc_id"][rows], n_words, phrase_matches, blocks], schema
                )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(scan_batches, SCANNED_SCHEMA).withColumn(
        "row_no", F.monotonically_increasing_id()
    )


def _find_occurrences[Value](
    words: Words, targets: Mapping[tuple[str, ...], Value]
) -> Iterator[tuple[int, int, Value]]:
    """Yield the row index, word offset and mapped value for each occurrence of an n-gram in ``targets``."""
    lexicon = sorted({word for ngram in targets for word in ngram})
    word_ids = (
        pc.index_in(words.vocabulary, pa.array(lexicon, pa.string()))
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    for length in {len(ngram) for ngram in targets if ngram}:
        starts = np.flatnonzero(word_ids[: max(len(word_ids) - length + 1, 0)] >= 0)
        for step in range(1, length):
            starts = starts[word_ids[starts + step] >= 0]
        rows = np.searchsorted(words.offsets, starts, side="right") - 1
        in_bounds = starts + length <= words.offsets[rows + 1]
        rows, starts = rows[in_bounds], starts[in_bounds]
        ngrams = np.array(lexicon, object)[
            word_ids[starts[:, None] + np.arange(length)]
        ]
        for row, start, ngram in zip(
            rows.tolist(), (starts - words.offsets[rows]).tolist(), map(tuple, ngrams)
        ):
            if ngram in targets:
                yield row, start, targets[ngram]


def _build_token_index(
    templates: Sequence[LicenseTemplate],
) -> dict[tuple[str, str], int]:
    bigrams = sorted(
        {
            bigram
            for template in templates
            for bigram in pairwise(_tokenize(template.text))
        }
    )
    return {bigram: token_id for token_id, bigram in enumerate(bigrams)}


def _tokenize(text: str) -> tuple[str, ...]:
    return tuple(
        word.decode()
        for word in text.encode().translate(ALPHANUMERIC_TRANSLATION).split()
    )


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
