"""Extract the main text of web pages using tag-path ratios (based on Wu et al., 2013).

An article's paragraphs share a tag path with high character and punctuation counts, both in total and
per block. These four features are fused into one score per path. Smoothing boosts paths close to the
top-scoring path, in the DOM tree or in reading order, which preserves headings, lists and quotations.
Blocks whose path score meets a threshold are kept as content. Pages are processed independently, so no
shuffle is needed.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfcast.llm.frames import let
from shelfcast.llm.html_blocks import PAGE_SCHEMA, parse_page

# Score multiplier for paths in an article or main element, applied again if they share the headline's container.
EMPHASIS = 4.0
MAX_LINK_DENSITY = 0.6


def extract_main_text(
    pages: DataFrame, threshold: float = 0.4, smoothing: float = 0.5
) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text`` and its length, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in
    page order with a blank line. Boilerplate paths (navigation, headers, footers, sidebars, forms, ads,
    notices and comments) and paths with high link density score zero. ``threshold`` is relative to the
    page's top-scoring path, and ``smoothing`` is the weight given to proximity to that path.

    Null or empty HTML, or a page without content, yields an empty string. All rows are preserved,
    including duplicates. Other columns pass through, but existing ``text`` and ``n_chars`` are overwritten.
    """

    @F.arrow_udf(PAGE_SCHEMA)
    def parse_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(parse_page, html_batch.to_pylist()), page_type, size=len(html_batch)
        )

    def extract_content(page: Column) -> Column:
        def filter_blocks(scores: Column) -> Column:
            return F.filter(
                page["blocks"], lambda block: scores[block["path_no"]] >= threshold
            )["text"]

        return F.array_join(
            let(score_paths(page["paths"], smoothing), filter_blocks), "\n\n"
        )

    page_type = to_arrow_type(DataType.fromDDL(PAGE_SCHEMA))
    pages = pages.withColumn(
        "text", let(parse_batch(F.col("html").cast("string")), extract_content)
    ).drop("html")
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def score_paths(paths: Column, smoothing: float) -> Column:
    """Return each path's smoothed score, relative to the top-scoring path."""

    def smooth_scores(scored_paths: Column) -> Column:
        top_entry = F.array_max(
            F.transform(
                scored_paths, lambda path: F.struct(path["fused"], path.alias("path"))
            )
        )
        return let(
            top_entry["path"],
            lambda best: F.transform(scored_paths, lambda path: score_path(path, best)),
        )

    def score_path(path: Column, best: Column) -> Column:
        proximity = F.exp(-2 * _path_distance(path, best) ** 2)
        score = (1 - smoothing) * path["fused"] / best["fused"] + smoothing * proximity
        return F.when(path["fused"] > 0, score).otherwise(0.0)

    return let(
        F.transform(paths, lambda path: path.withField("fused", _fused_score(path))),
        smooth_scores,
    )


def _fused_score(path: Column) -> Column:
    """Score a path by the geometric mean of its total and per-block text and punctuation counts."""
    n_text_chars = path["n_chars"] - path["n_link_chars"]
    n_punct = path["n_marks"]
    product = (
        n_text_chars
        / path["n_blocks"]
        * n_text_chars
        * (1 + n_punct)
        * (1 + n_punct / path["n_blocks"])
    )
    is_noise = path["is_furniture"] | (
        path["n_link_chars"] > MAX_LINK_DENSITY * path["n_chars"]
    )
    return F.when(is_noise, 0.0).otherwise(product**0.25 * EMPHASIS ** path["emphasis"])


def _path_distance(path: Column, best: Column) -> Column:
    """Return the tree distance from the best path's container, or the distance outside its block range if smaller."""
    parent = F.regexp_replace(best["container"], "(?<=/)[^/]+/$", "")
    tree_distance = F.when(path["path"].startswith(best["container"]), 0).when(
        path["path"].startswith(parent), 1
    )
    heading_offset = F.when(path["path"].rlike("/h[1-6]/$"), 1).otherwise(0)
    before = best["first_block"] - path["first_block"] - heading_offset
    after = path["last_block"] - best["last_block"]
    return F.least(tree_distance.otherwise(2), F.greatest(before, after, F.lit(0)))
