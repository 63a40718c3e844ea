from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm.frames import read_table, materialize
from tests.llm.support import with_conflicting_columns
from tests.support import get_data_folder, collect_sorted_rows

COPY, NEAR_COPY, JUNK, PRIVATE, BLANK = range(10_000, 10_005)


def test_stages_filter_deduplicate_redact_and_pack_in_sequence(spark):
    folder = get_data_folder("sf0.01")
    source_df = read_table(spark, folder, "documents")
    filtered = source_df.join(
        read_table(spark, folder, "labels").filter("quality = 1"), "doc_id"
    )
    text = filtered.filter("n_chars > 3000").orderBy("doc_id").first().text
    # The corrupted text and the email address are synthetic.
    pii_text = (
        f"{' '.join(reversed(text.split(' ')))} Write to ann@mail.example.com today."
    )
    injected = {
        COPY: text,
        NEAR_COPY: f"{text} More.",
        JUNK: text.replace(" ", "### "),
        PRIVATE: pii_text,
        BLANK: None,
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in injected.items()]
    docs_df = with_conflicting_columns(
        source_df.union(spark.createDataFrame(rows * 2, source_df.schema))
    )

    outputs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], folder), name))
    assert all(output.dtypes == docs_df.dtypes for output in outputs[:-1])
    _, filtered, deduped, redacted, packed = (
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")] for df in outputs
    )
    assert (
        JUNK not in filtered
        and {COPY, NEAR_COPY, PRIVATE} <= set(filtered)
        and len(filtered) > 0.8 * source_df.count()
    )
    assert {COPY, NEAR_COPY}.isdisjoint(deduped) and len(set(deduped)) == len(
        deduped
    ) > 0.8 * len(filtered)
    assert redacted == deduped == sorted(set(packed))
    (row,) = outputs[3].filter(F.col("doc_id") == PRIVATE).collect()
    assert row.text.endswith("Write to [EMAIL] today.") and row.n_chars == len(row.text)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, get_data_folder("sf0.001"), name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
