"""PII detection using strict patterns plus candidates accepted by calibrated boosted trees. Requires no shuffle."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, xxhash64

from chargegrid.llm.frames import sanitise_text, with_kernel_columns
from chargegrid.llm.pii.boosting import (
    BoostedTrees,
    fit_calibration,
    fit_trees,
    sigmoid,
)
from chargegrid.llm.pii.examples import generate_synthetic_examples
from chargegrid.llm.pii.features import extract_features
from chargegrid.llm.pii.patterns import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    strict_spans,
)

# Every Nth example is held out from tree training to calibrate the scores and select the thresholds.
_HELD_OUT = 4
_CANDIDATE_BATCH_SIZE = 2**14

_SPANS_DDL_TYPE = "array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class SpanModel(NamedTuple):
    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.trees.scores(features) + self.intercept)

    def only(self, kinds: Collection[str]) -> SpanModel:
        """Return a copy of the model that only accepts candidates of the given kinds."""
        return self._replace(
            thresholds={
                kind: self.thresholds[kind] if kind in kinds else np.inf
                for kind in KINDS
            }
        )


def detect_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add ``strict_spans`` (strict pattern matches) and ``spans`` (those plus the model's, sorted by kind and start).

    A null or empty text has no spans, and long texts are not truncated. Overlapping candidates are resolved by highest
    probability, then greatest length, then span order. Rows are processed independently, so duplicates are preserved
    and empty input gives an empty result. Other columns pass through unless they share a name with an output column.
    """
    model = model or default_model()

    def kernel(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(spans, _SPANS_ARROW_TYPE) for spans in _detect_spans(texts, model)
        ]

    return with_kernel_columns(
        docs,
        sanitise_text(),
        lambda: kernel,
        strict_spans=_SPANS_DDL_TYPE,
        spans=_SPANS_DDL_TYPE,
    )


def redact_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each span that :func:`detect_pii` finds in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. A null text stays null, and nothing else changes.
    """
    model = model or default_model()

    def kernel(texts: pa.Array) -> list[pa.Array]:
        _, spans_by_row = _detect_spans(texts, model)
        redacted = [
            _redact(texts[row].as_py(), spans)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        return [
            pc.replace_with_mask(
                texts, pa.array(map(bool, spans_by_row)), pa.array(redacted, texts.type)
            )
        ]

    return with_kernel_columns(
        docs, make_valid_utf8("text"), lambda: kernel, text="string"
    )


def fit_span_model(
    annotated: DataFrame, max_examples: int = 20_000, precision: float = 0.98
) -> SpanModel:
    """Train on a sample of at most ``max_examples`` short passages, given as ``text`` and all their ``spans``.

    Each kind's threshold is the lowest probability, at least 0.5, at which held-out candidates reach ``precision``.
    """
    passages = annotated.filter("text IS NOT NULL").select("text", "spans")
    sample = passages.orderBy(xxhash64("text"), "spans").limit(max_examples).collect()
    return _fit_from_examples(
        ((text, [Span(*span) for span in spans or ()]) for text, spans in sample),
        precision,
    )


@cache
def default_model(examples: int = 8000, precision: float = 0.98) -> SpanModel:
    """Return a model trained on synthetic examples. It is deterministic and independent of the corpus."""
    return _fit_from_examples(generate_synthetic_examples(examples), precision)


def _fit_from_examples(
    examples: Iterable[tuple[str, list[Span]]], precision: float
) -> SpanModel:
    labelled_candidates = [
        (extract_features(text, span), span in spans, span.kind, index % _HELD_OUT == 0)
        for index, (text, spans) in enumerate(examples)
        for span in find_candidate_spans(text)
    ]
    if len({is_holdout for *_, is_holdout in labelled_candidates}) < 2:
        raise ValueError("the examples hold too few candidates to learn from")
    features, labels, kinds, holdout_mask = map(np.array, zip(*labelled_candidates))
    trees = fit_trees(features[~holdout_mask].astype(float), labels[~holdout_mask])
    model = SpanModel(
        trees,
        *fit_calibration(trees.scores(features[holdout_mask]), labels[holdout_mask]),
        thresholds={},
    )
    for kind in KINDS:
        kind_mask = holdout_mask & (kinds == kind)
        model.thresholds[kind] = _select_threshold(
            model.probabilities(features[kind_mask]), labels[kind_mask], precision
        )
    return model


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.unique(probabilities.clip(min=0.5)):
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= precision:
            return float(threshold)
    return np.inf


def _detect_spans(
    texts: pa.Array, model: SpanModel
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return the strict spans and the full list of spans for each text."""
    row_indices = np.flatnonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)
    )
    texts_by_row = dict(zip(row_indices.tolist(), texts.take(row_indices).to_pylist()))
    accepted = {row: [] for row in texts_by_row}
    candidates = (
        (row, span)
        for row, text in texts_by_row.items()
        for span in find_candidate_spans(text)
    )
    while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
        probabilities = model.probabilities(
            np.array([extract_features(texts_by_row[row], span) for row, span in batch])
        )
        for (row, span), probability in zip(batch, probabilities):
            if probability >= model.thresholds[span.kind]:
                accepted[row].append((probability, span))

    strict = [[]] * len(texts)
    all_spans = [[]] * len(texts)
    for row, text in texts_by_row.items():
        strict[row] = strict_spans(text)
        all_spans[row] = sorted(
            strict[row]
            + _select_non_overlapping(accepted[row], strict[row], len(text)),
            key=lambda span: span.order,
        )
    return strict, all_spans


def _select_non_overlapping(
    accepted: list[tuple[float, Span]], strict: list[Span], text_length: int
) -> list[Span]:
    """Greedily select the best non-overlapping candidates, then drop those fully covered by strict spans."""
    strict_mask, selected_mask = np.zeros((2, text_length), bool)
    for span in strict:
        strict_mask[span.start : span.end] = True
    selected = []
    for _, span in sorted(
        accepted,
        key=lambda item: (-item[0], item[1].start - item[1].end, item[1].order),
    ):
        if not selected_mask[span.start : span.end].any():
            selected_mask[span.start : span.end] = True
            selected.append(span)
    return [span for span in selected if not strict_mask[span.start : span.end].all()]


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
