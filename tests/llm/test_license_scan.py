import random
from itertools import pairwise

import pytest

from shelfcast.llm import queries
from shelfcast.llm.frames import read_table
from shelfcast.llm.license_scan import block_stride, find_matching_blocks, scan_licenses
from shelfcast.llm.license_templates import LICENSE_PHRASES, LicenseTemplate
from tests.llm.support import (
    extract_alphanumeric_words,
    create_documents_df,
    generate_text,
)
from tests.support import get_data_folder, collect_sorted_rows


def compute_reference_columns(text: str | None) -> tuple:
    words = extract_alphanumeric_words(text)
    matches = [
        (pos, label)
        for phrase, label in LICENSE_PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1.0])
def test_block_filtering_matches_brute_force_containment(spark, threshold):
    rng = random.Random(6)

    def random_text(n_words: int) -> str:
        return " ".join(rng.choices("abcdefg", weights=range(1, 8), k=n_words))

    templates = [
        LicenseTemplate(f"t{n}", "any", random_text(n)) for n in (3, 6, 6, 9, 12, 16)
    ]
    texts = [random_text(rng.randint(0, 150)) for _ in range(80)]
    stride = block_stride(templates)
    expected = []
    for doc_id, words in enumerate(map(str.split, texts)):
        for start in range(0, len(words), stride):
            block_bigrams = set(pairwise(words[start : start + 2 * stride + 1]))
            for template_idx, template in enumerate(templates):
                template_bigrams = set(pairwise(template.text.split()))
                if (
                    containment := len(block_bigrams & template_bigrams)
                    / len(template_bigrams)
                ) >= threshold:
                    expected.append(
                        (doc_id, start, template_idx, template.label, containment)
                    )
    assert len(expected) > 20
    assert (
        collect_sorted_rows(
            find_matching_blocks(
                create_documents_df(spark, enumerate(texts)), templates, threshold
            )
        )
        == expected
    )


def test_labels_license_notices_and_handles_edge_cases(spark):
    wrapped_notice = "Redistribution and use in\n * source and binary forms, with or without any\n * modification, are"
    labels_by_text = {
        None: "",
        "": "",
        "MIT\nLICENSE; mit-license apache_license": "apache,mit",
        "submit license, mit licenses, mit licenseé, mit": "",
        "license: Licensed under CC BY-NC 4.0.": "cc-by-nc",
        f"{generate_text(1, 30)} {wrapped_notice} permitted provided that the following conditions are met:": "bsd",
        "the GNU Lesser General Public License": "gpl,lgpl",
        f"{generate_text(2, 60_000)} SPDX-License-Identifier: Apache-2.0": "apache",
    }
    rows = list(enumerate(labels_by_text))
    actual = collect_sorted_rows(
        scan_licenses(create_documents_df(spark, [*rows, rows[-1], (None, None)]))
    )
    expected = [
        (doc_id, *compute_reference_columns(text), labels_by_text[text])
        for doc_id, text in [(None, None), *rows, rows[-1]]
    ]
    assert [row[:-1] for row in actual] == expected
    assert [row[-1] for row in actual] == [0, 0, 0, 0, 0, 1, 0.95, 1, 1, 1]


def test_preserves_base_labels_on_sample_data(spark):
    folder = get_data_folder("sf0.01")
    texts = dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    actual = queries.detect_document_licenses(spark, folder).collect()
    assert {row.doc_id: tuple(row[1:6]) for row in actual} == {
        doc_id: compute_reference_columns(texts[doc_id]) for doc_id in texts
    }
    for row in actual:
        normalized_text = "-".join(extract_alphanumeric_words(texts[row.doc_id]))
        extra_labels = {
            label
            for label in ("cc-by-nc", "all-rights-reserved")
            if label in normalized_text
        }
        assert (
            set(row.labels.split(",")) - {""}
            == set(row.base_labels.split(",")) - {""} | extra_labels
        )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
