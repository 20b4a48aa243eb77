"""Test PII detection and redaction. All addresses, numbers and tokens here are synthetic."""

import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargegrid.llm.pii.detector import (
    _detect_spans,
    default_model,
    detect_pii,
    fit_span_model,
    redact_pii,
)
from chargegrid.llm.pii.examples import generate_synthetic_examples
from chargegrid.llm.pii.patterns import find_candidate_spans, passes_luhn, strict_spans
from tests.helpers import collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"@.-+ ()aé0٣\n",
    "a@b.c",
    "1.2.",
    "256",
    "0255.",
    "+1 ",
    "4111 1111",
    "11111111",
    "4111111111111111",
]


def reference_find_pii(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def compute_precision_recall(model, examples):
    """Return exact-match span precision and recall, ignoring strict spans that are not annotated."""
    texts, expected = zip(*examples)
    strict, predicted = _detect_spans(pa.array(texts), model)
    true_positives = sum(
        len(set(spans) & set(labels)) for spans, labels in zip(predicted, expected)
    )
    false_positives = sum(
        len(set(spans) - set(labels) - set(strict_matches))
        for spans, labels, strict_matches in zip(predicted, expected, strict)
    )
    return true_positives / (true_positives + false_positives), true_positives / sum(
        map(len, expected)
    )


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_strict_spans_match_reference_patterns(text):
    assert strict_spans(text) == list(reference_find_pii(text))


def test_luhn_checksum():
    assert [
        passes_luhn(digits)
        for digits in ("79927398713", "79927398710", "4111111111111111")
    ] == [True, False, True]


@pytest.mark.parametrize("unit", ["a", "7", "a@", "a.", "+1 ", ":", " at ", "a dot "])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    text = unit * 100_000 + "@"
    start_time = time.process_time()
    strict_spans(text), list(find_candidate_spans(text))
    assert time.process_time() - start_time < 10


def test_model_is_accurate_on_held_out_examples():
    precision, recall = compute_precision_recall(
        default_model(), generate_synthetic_examples(2000, seed=1)
    )
    assert precision > 0.97 and recall > 0.95


# Formats that are absent from the default model's training data.
UNSEEN_FORMATS = {
    "email": (
        "W_W @ W-W.T",
        "W+W [AT] W [DOT] T",
        "W(at)W.T",
        "W.W.W {at} W.W.T",
        "W## at W dot W dot T",
    ),
    "ip": ("fdHH:HHHH::H", "2HHH:H:H:HH::HHH", "2HHH:HHHH:HHHH:HHHH::#"),
    "card": (
        *("4###-####-####-####", "55## #### #### ####", "37##-######-#####"),
        *("52##.####.####.####", "30############"),
    ),
    "phone": (
        *("0N-####-####", "(0N) #### ####", "0N## ### ## ##"),
        *("+81 N#-####-####", "(N#) 9####-####", "0N# ### ####"),
    ),
    "secret": ("#" + "R" * 27, "W_W_#" + "R" * 23, "R" * 12 + "#-" + "R" * 30),
}
UNSEEN_HARD_NEGATIVES = (
    *(
        "20##/0N/1# 0#:3#",
        "##-#######-#",
        "N.###.###.###,##",
        "v#.##.#-W.####",
        "979-#-#####-###-#",
        "####/####/##",
    ),
    *("W-######-W-######", "##:3#:4#.###", "N#.###### -N#.######", "H" * 56),
)


def test_model_generalizes_to_unseen_formats():
    precision, recall = compute_precision_recall(
        default_model(),
        generate_synthetic_examples(2000, 1, UNSEEN_FORMATS, UNSEEN_HARD_NEGATIVES),
    )
    assert precision > 0.85 and recall > 0.75


def test_fits_model_on_annotated_rows(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    annotated_df = spark.createDataFrame(
        [*generate_synthetic_examples(2500, seed=2), (None, None), ("plain", None)],
        schema,
    )
    precision, recall = compute_precision_recall(
        fit_span_model(annotated_df, max_examples=2000),
        generate_synthetic_examples(1000, seed=3),
    )
    assert precision > 0.95 and recall > 0.9
    with pytest.raises(ValueError, match="too few candidates"):
        fit_span_model(annotated_df.limit(0))


def test_redacts_pii_missed_by_strict_patterns_and_preserves_hard_negatives(
    spark, any_corpus_size
):
    expected_redactions = {
        "🙂 ann@example.org, 192.0.2.7": "🙂 [EMAIL], [IP]",
        "so +1 (202) 555-0143 4111111111111111 then": "so [PHONE] [CARD] then",
        "write to ann [at] example [dot] org today": "write to [EMAIL] today",
        "ask josé.ruiz@example.org now": "ask [EMAIL] now",
        "call (202) 555-0143 or 01 99 00 12 34.": "call [PHONE] or [PHONE].",
        "Mobile: 98765 43210, Handy: 0151 2345 6789": "Mobile: [PHONE], Handy: [PHONE]",
        'set api_token = "xK3mQ9vLp2RtY7wZn4BcF8hJd6Gs1AeU" here': 'set api_token = "[SECRET]" here',
        "paid by 3782 822463 10005 from 2001:db8::17": "paid by [CARD] from [IP]",
        random_text(0, 200_000)
        + " bo@example.com": random_text(0, 200_000)
        + " [EMAIL]",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Apache License, Version 2.0, released 2004-01-15 12:30:45",
        "order 1234567890123456 costs 1 250 000 000, see ISBN 978-0-306-40615-7",
        "fixed in 3f2a9c1e7b4d8a6f0c5e2b9d1a7f4c8e6b3d0a5f, see release-notes-2024-spring",
        "we met at noon. Then at example.org",
    ]
    rows = [
        *enumerate([*expected_redactions, *clean_texts]),
        *[(None, "bo@example.com")] * 2,
    ]
    actual = collect_dicts(
        redact_pii(
            with_conflicting_columns(make_documents_df(spark, rows), "spans", "fields")
        )
    )
    assert [row["text"] for row in actual] == [
        *expected_redactions.values(),
        *clean_texts,
        "[EMAIL]",
        "[EMAIL]",
    ]
    assert_columns_preserved(actual, "spans", "fields")


def test_spans_use_code_point_offsets_and_include_strict_spans(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "🙂 10.0.0.1 éa@example.org"), (2, None)]),
        "spans",
    )
    pii_row, null_row = detect_pii(docs_df).collect()
    assert pii_row.strict_spans == [("email", 12, 25), ("ip", 2, 10)]
    assert pii_row.spans == [("email", 11, 25), *pii_row.strict_spans]
    assert null_row.strict_spans == null_row.spans == []


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(detect_pii(redact_pii(make_documents_df(spark, [])))) == []
