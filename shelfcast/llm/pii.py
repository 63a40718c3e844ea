"""PII detection and redaction using weak supervision and only built-in Spark functions.

Regex patterns extract candidate spans, which regex, gazetteer and context labelers then vote on. Votes
across the corpus are used to estimate each labeler's accuracy and to train the final classifier.
Detection shuffles only the candidates, never the full texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm import pii_labelers
from shelfcast.llm.frames import let, split_by_likely_match, materialize
from shelfcast.llm.pii_labelers import PATTERNS, PiiPattern
from shelfcast.llm.weak_supervision import fit_weak_classifier

CONTEXT_CHARS = 32

# The join key includes the text hash so that rows with null or duplicate ids get their own spans.
TEXT_KEY = ["id_key", "text_key"]


def with_pii_spans(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add or replace the ``pii_spans`` column, which lists each row's PII spans in text order.

    A span has ``start`` and ``end`` in code points (end exclusive), ``byte_start`` and ``byte_end``, a
    ``kind``, a ``probability`` and ``is_base``. Valid emails, IPv4 addresses, card numbers and
    international phone numbers are base spans and are always included. Other candidates need a probability
    above ``threshold`` and must not be nested in another span. A null or empty ``text`` has no spans.
    """
    keyed_docs = _with_text_key(docs.drop("pii_spans"))
    docs_with_spans = keyed_docs.join(
        _detect_spans(keyed_docs, threshold), TEXT_KEY, "left"
    )
    return docs_with_spans.select(
        "row.*", F.coalesce("spans", F.array()).alias("pii_spans")
    )


def redact_pii(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Texts without spans (including nulls) and all other columns are unchanged. Nearly all rows
    without spans bypass the shuffle.
    """
    keyed_docs = _with_text_key(docs)
    spans = materialize(_detect_spans(keyed_docs, threshold), "pii-spans")
    likely_pii_docs, clean_docs = split_by_likely_match(keyed_docs, spans, "text_key")
    redacted_row = F.col("row").withField(
        "text", redact_spans(F.col("row.text").cast("string"), F.col("spans"))
    )
    redacted_docs = likely_pii_docs.join(spans, TEXT_KEY, "left").select(
        redacted_row.alias("row")
    )
    return redacted_docs.select("row.*").union(clean_docs.select("row.*"))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace the given spans with placeholders. Slicing by byte offset keeps the running time linear."""

    def build_redacted_text(text_bytes: Column) -> Column:
        def render_span(span: Column) -> Column:
            gap = F.substring(
                text_bytes,
                span["covered_bytes"] + 1,
                span["byte_start"] - span["covered_bytes"],
            )
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["byte_end"] > span["covered_bytes"],
                F.concat(gap.cast("string"), placeholder),
            )

        tail = F.substr(text_bytes, F.array_max(spans["byte_end"]) + 1).cast("string")
        return F.concat(F.array_join(F.transform(spans, render_span), ""), tail)

    return F.when(
        F.size(spans) > 0, let(text.cast("binary"), build_redacted_text)
    ).otherwise(text)


def _with_text_key(docs: DataFrame) -> DataFrame:
    id_key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return docs.select(id_key, F.xxhash64("text"), F.struct("*")).toDF(*TEXT_KEY, "row")


def _detect_spans(keyed_docs: DataFrame, threshold: float) -> DataFrame:
    """Extract, label and classify candidates, and return ``spans`` for each text that contains PII."""
    candidates = materialize(
        _apply_labelers(_extract_candidates(keyed_docs)), "pii-candidates"
    )
    classifier = fit_weak_classifier(
        candidates,
        "kind",
        [*pii_labelers.build_labeler_votes()],
        [*pii_labelers.build_classifier_features()],
    )
    scored = candidates.withColumn("probability", classifier.probability())
    return _collect_spans_by_text(
        scored.filter(F.col("is_base") | (F.col("probability") > threshold))
    )


def _extract_candidates(keyed_docs: DataFrame) -> DataFrame:
    """Return one row per regex match, with context and offsets derived from the gaps between matches."""
    text = F.col("row.text").cast("string")
    match_arrays = []
    for prefilter in dict.fromkeys(pattern.needs for pattern in PATTERNS):
        matches = [
            _extract_matches(text, i, pattern)
            for i, pattern in enumerate(PATTERNS)
            if pattern.needs == prefilter
        ]
        match_arrays.append(
            F.when(text.rlike(prefilter), F.concat(*matches)).otherwise(F.array())
        )
    matches = keyed_docs.select(*TEXT_KEY, F.inline(F.concat(*match_arrays))).distinct()

    running_window = Window.partitionBy(*TEXT_KEY, "pattern_no").orderBy("match_no")
    end = F.sum(F.col("gap_chars") + F.length("value")).over(running_window).cast("int")
    byte_end = (
        F.sum(F.col("gap_bytes") + F.octet_length("value"))
        .over(running_window)
        .cast("int")
    )
    return matches.withColumns({"end": end, "byte_end": byte_end}).withColumns(
        {
            "start": F.col("end") - F.length("value"),
            "byte_start": F.col("byte_end") - F.octet_length("value"),
        }
    )


def _extract_matches(text: Column, pattern_no: int, pattern: PiiPattern) -> Column:
    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, match_no: F.struct(
                F.lit(pattern_no).alias("pattern_no"),
                F.lit(pattern.kind).alias("kind"),
                F.lit(pattern.is_base).alias("may_be_base"),
                match_no.alias("match_no"),
                value.alias("value"),
                F.length(gaps[match_no]).alias("gap_chars"),
                F.octet_length(gaps[match_no]).alias("gap_bytes"),
                F.substring(gaps[match_no], -CONTEXT_CHARS, 2 * CONTEXT_CHARS).alias(
                    "before"
                ),
                F.substring(gaps[match_no + 1], 1, 2).alias("after"),
            ),
        )

    def add_context(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern.regex))
        return let(gaps, lambda bound_gaps: build_match_structs(values, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern.regex), 0), add_context)


def _apply_labelers(candidates: DataFrame) -> DataFrame:
    """Replace candidate text with numeric votes and features so that no PII is written to shared storage."""
    signals = (
        pii_labelers.build_labeler_votes() | pii_labelers.build_classifier_features()
    )
    return candidates.select(
        *TEXT_KEY,
        "start",
        "end",
        "byte_start",
        "byte_end",
        "kind",
        (F.col("may_be_base") & pii_labelers.is_valid()).alias("is_base"),
        *(signal.alias(name) for name, signal in signals.items()),
    )


def _collect_spans_by_text(accepted_spans: DataFrame) -> DataFrame:
    """Collect each text's spans. ``covered_bytes`` is the maximum ``byte_end`` of the preceding spans."""
    span_window = Window.partitionBy(*TEXT_KEY).orderBy(
        "start", F.desc("end"), F.desc("is_base"), "kind"
    )
    covered_bytes = F.max("byte_end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outer_spans = accepted_spans.withColumn(
        "covered_bytes", F.coalesce(covered_bytes, F.lit(0))
    )
    outer_spans = outer_spans.filter("is_base OR byte_end > covered_bytes")
    span = F.struct(
        "start",
        "end",
        "kind",
        "is_base",
        "probability",
        "byte_start",
        "byte_end",
        "covered_bytes",
    )
    return outer_spans.groupBy(*TEXT_KEY).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
