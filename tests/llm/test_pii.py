"""Tests for PII detection and redaction. All addresses, numbers, keys and names are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.frames import read_table
from shelfcast.llm.pii import redact_pii, with_pii_spans
from shelfcast.llm.weak_supervision import estimate_accuracy
from tests.llm.support import create_documents_df, generate_text, uses_python_udf
from tests.support import get_data_folder, collect_sorted_rows


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_valid_card_number(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (regex, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes_on_random_text(spark):
    rng = random.Random(13)
    fragments = [
        *"0123456789",
        *"....  --++@@()",
        "a",
        "b.c",
        "😀",
        "é",
        "\n",
        "255",
        "256",
        "007",
        "4242 ",
        "1.2.",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(1500)]
    texts += [
        "".join(rng.choices("01234567890123456789 -+.", k=60)) for _ in range(1500)
    ]
    texts += [
        "a@b.c_d@e.f@g.h",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0000000001.2.3.000255",
    ]
    actual = with_pii_spans(create_documents_df(spark, enumerate(texts))).collect()
    spans = {
        row.doc_id: sorted((s.kind, s.start, s.end) for s in row.pii_spans if s.is_base)
        for row in actual
    }
    assert spans == {
        doc_id: sorted(find_reference_spans(text)) for doc_id, text in enumerate(texts)
    }
    assert {span[0] for doc_spans in spans.values() for span in doc_spans} == set(
        REFERENCE_DETECTORS
    )


def test_redacts_pii_and_preserves_other_text(spark):
    hex_token = "9f2c41d87be0a35c6d1e48f7b92a05c3d6e1f480"
    redactions = {
        "é😀 ann@mail.example.com, 10.1.2.3 or +1 (555) 010-2030!": "é😀 [EMAIL], [IP] or [PHONE]!",
        "Card 4242 4242 4242 4242.": "Card [CARD].",
        "10.1.2.200 4242424242424242 12 27": "[IP] [CARD] 12 27",
        "Call (555) 010-2030 or write to bo [at] mail [dot] org": "Call [PHONE] or write to [EMAIL]",
        f'token = "{hex_token}"': 'token = "[SECRET]"',
        "Dear Maria Ribera, your SSN 219-09-9999": "Dear [NAME], your SSN [SSN]",
        "Seen by Dr. Quill Harrow at host 2001:db8:0:1:2:3:4:5": "Seen by Dr. [NAME] at host [IP]",
        "root@10.1.2.3 is one span": "[EMAIL] is one span",
        "ü a@b.org " * 20_000: "ü [EMAIL] " * 20_000,
    }
    clean_texts = [
        None,
        "",
        generate_text(1, 300),
        f"See commit {hex_token}",
        "In New York, 12:30:45 on 2020-01-02, version 1.2.3",
    ]
    clean_texts += [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "It is Green Valley Road",
    ]
    rows = [
        *enumerate([*redactions, *clean_texts]),
        (0, "other text, same id"),
        (1, list(redactions)[1]),
        (None, "x@y.org"),
    ]
    docs_df = create_documents_df(spark, rows)
    redacted_df = redact_pii(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, (redactions | {"x@y.org": "[EMAIL]"}).get(text, text))
        for doc_id, text in rows
    ]
    assert sorted(
        map(tuple, redacted_df.select("doc_id", "text").collect()), key=str
    ) == sorted(expected, key=str)


def test_estimates_labeling_function_accuracy_without_ground_truth():
    rng = np.random.default_rng(14)
    true_labels = np.where(rng.random(20_000) < 0.4, 1, -1)[:, None]
    accuracy = np.array([0.95, 0.85, 0.7, 0.65])
    is_correct, has_vote = rng.random((2, len(true_labels), 4)) < [
        [accuracy],
        [[0.7] * 4],
    ]
    votes = np.where(is_correct, true_labels, -true_labels) * has_vote
    estimated_accuracy, positive_probs = estimate_accuracy(
        votes, np.zeros(len(true_labels), int), np.ones(len(true_labels))
    )
    assert estimated_accuracy == pytest.approx(accuracy, abs=0.02)
    assert np.mean((positive_probs > 0.5) == (true_labels[:, 0] > 0)) > np.mean(
        (votes.sum(axis=1) > 0) == (true_labels[:, 0] > 0)
    )


def test_preserves_base_spans_on_sample_data_without_python_udfs(spark, capsys):
    folder = get_data_folder("sf0.01")
    texts = dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    result_df = queries.detect_personal_data(spark, folder)
    assert not uses_python_udf(result_df, capsys)
    actual = result_df.collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9]", texts[row.doc_id]) or row.spans == ""


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(redact_pii(create_documents_df(spark, []))) == []
