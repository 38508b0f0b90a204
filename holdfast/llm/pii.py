"""Detect and mask personal data (PII) using weak supervision, with no hand-labeled spans.

Pattern, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts the spans for each
combination of votes and traits. Expectation-maximization estimates each labeler's reliability per PII kind from the
agreement between labelers, and the resulting soft labels train the final classifier.
"""

from bisect import bisect_left
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.chunks import map_chunks
from holdfast.llm.frames import restore_columns, set_aside, text_or_empty
from holdfast.llm.logistic import fit_logistic, sigmoid
from holdfast.llm.pii_labelers import (
    KINDS,
    LABELERS,
    TRAITS,
    Span,
    find_candidate_spans,
)

# Weight of a labeler's prior reliability, as a pseudo-count of votes.
PRIOR_VOTES = 20
_PRIOR_RELIABILITIES = np.array(list(LABELERS.values()))
_MAX_EM_STEPS = 500
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "certain": pa.bool_(),
        }
    )
)


class SpanModel(NamedTuple):
    """Labeler `reliabilities` and classifier `weights` for the votes and traits, keyed by PII kind."""

    reliabilities: dict[str, np.ndarray]
    weights: dict[str, np.ndarray]


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximization, weighting the rows of `votes` by `counts`.

    Assumes that labeler errors are independent and that no labeler is worse than chance.
    """
    reliabilities = priors
    for _ in range(_MAX_EM_STEPS):
        pii_probs = sigmoid(votes @ _log_odds(reliabilities))[:, None]
        expected_correct = counts @ (
            (votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs)
        )
        prev_reliabilities = reliabilities
        reliabilities = np.clip(
            (expected_correct + PRIOR_VOTES * priors)
            / (counts @ (votes != 0) + PRIOR_VOTES),
            0.5,
            0.995,
        )
        if np.abs(reliabilities - prev_reliabilities).max() < 1e-7:
            break
    return reliabilities


def fit_span_model(docs: DataFrame, text: str = "text") -> SpanModel:
    """Fit the model on the candidate spans of all documents. A kind that never occurs keeps the prior reliabilities.

    Only one count per combination of kind, seven votes and five trait flags is collected to the driver.
    """
    span_features = map_chunks(
        _extract_features_batch,
        "array<struct<kind: string, evidence: array<tinyint>>>",
        text_or_empty(text),
    )
    feature_counts = (
        docs.select(span_features.alias("spans"))
        .select(F.inline("spans"))
        .groupBy("kind", "evidence")
        .count()
    )
    count_rows = sorted(feature_counts.collect())
    model = SpanModel({}, {})
    for kind in KINDS:
        matrix = np.array(
            [
                [*features, count]
                for row_kind, features, count in count_rows
                if row_kind == kind
            ],
            float,
        )
        matrix = matrix.reshape(-1, len(LABELERS) + len(TRAITS) + 1)
        votes, features, counts = (
            matrix[:, : len(LABELERS)],
            matrix[:, :-1],
            matrix[:, -1],
        )
        model.reliabilities[kind] = estimate_reliabilities(
            votes, counts, _PRIOR_RELIABILITIES
        )
        vote_weights = _log_odds(model.reliabilities[kind])
        prior = np.concatenate([vote_weights, np.zeros(len(TRAITS))])
        model.weights[kind] = fit_logistic(
            features,
            sigmoid(votes @ vote_weights),
            counts * votes.any(axis=1),
            prior,
            1.0,
        )
    return model


def find_personal_data(
    docs: DataFrame, model: SpanModel, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Add the PII `spans` (`kind`, `start`, `end`), sorted by kind and start, with end-exclusive code point offsets.

    Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are marked `certain`
    and may overlap. Any other candidate is included if its classifier score is at least `threshold` and it overlaps
    neither a certain span nor an earlier accepted span. Null and empty texts have no spans. Rows are processed
    independently. Empty input produces empty output, and input columns are preserved unless an output column has the
    same name.
    """

    def detect_spans_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_detect_spans(model, threshold, text) for text in texts.to_pylist()],
            _SPANS_TYPE,
        )

    return_type = (
        "array<struct<kind: string, start: bigint, end: bigint, certain: boolean>>"
    )
    return restore_columns(
        set_aside(
            docs, spans=map_chunks(detect_spans_batch, return_type, text_or_empty(text))
        ),
        docs,
        "spans",
    )


def mask_personal_data(
    docs: DataFrame, model: SpanModel, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Replace the spans from `find_personal_data` with placeholders such as `[EMAIL]`. Overlapping spans share one.

    All rows are kept. Null texts and texts without spans are unchanged.
    """
    masked = map_chunks(
        partial(_mask_texts, model, threshold), "string", text_or_empty(text)
    )
    return docs.withColumn(text, F.coalesce(masked, text))


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _extract_span_features(span: Span) -> list[int]:
    return [int(feature_fn(span)) for feature_fn in (*LABELERS, *TRAITS.values())]


def _extract_features_batch(texts: pa.Array) -> pa.Array:
    arrow_type = pa.list_(
        pa.struct({"kind": pa.string(), "evidence": pa.list_(pa.int8())})
    )
    return pa.array(
        [
            [
                (span.kind, _extract_span_features(span))
                for span in find_candidate_spans(text)
            ]
            for text in texts.to_pylist()
        ],
        arrow_type,
    )


def _detect_spans(
    model: SpanModel, threshold: float, text: str
) -> list[tuple[str, int, int, bool]]:
    candidates = sorted(
        find_candidate_spans(text).items(),
        key=lambda entry: (entry[0].start, -entry[0].end),
    )
    spans = [
        (span.kind, span.start, span.end, True)
        for span, is_certain in candidates
        if is_certain
    ]
    starts = [span[1] for span in spans]
    max_ends = list(accumulate((span[2] for span in spans), max, initial=0))
    last_end = 0
    for span, _ in candidates:
        is_disjoint = span.start >= max(
            last_end, max_ends[bisect_left(starts, span.end)]
        )
        if (
            is_disjoint
            and sigmoid(model.weights[span.kind] @ _extract_span_features(span))
            >= threshold
        ):
            spans.append((span.kind, span.start, span.end, False))
            last_end = span.end
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _mask_texts(model: SpanModel, threshold: float, texts: pa.Array) -> pa.Array:
    def mask_text(text: str) -> str | None:
        parts, cursor = [], 0
        for kind, start, end, _ in sorted(
            _detect_spans(model, threshold, text), key=lambda span: span[1]
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None

    return pa.array(map(mask_text, texts.to_pylist()), pa.string())
