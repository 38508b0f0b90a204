"""Document quality filtering, using a conditional random field (CRF) to label lines as content or boilerplate.

Lines are split on line feeds and words on ASCII whitespace. Blank lines are neither labelled nor counted.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import crf
from holdfast.llm.chunks import (
    map_chunks,
    flatten_bytes,
    to_list_array,
    to_struct_array,
    find_runs,
    split_words,
)
from holdfast.llm.frames import (
    restore_columns,
    labelled_sample,
    set_aside,
    text_or_empty,
)

SYMBOLS = b"#*$%&|<>"
SEPARATORS = ["|", "/", "-", ">", "»", "·", "•"]

# Line features and their weights before training; positive weights indicate boilerplate.
# Each `*_share` feature is a fraction of the line's words.
INITIAL_WEIGHTS = {
    "constant": -1.0,
    "log_words": -0.5,
    "symbol_share": 8.0,
    "separator_share": 8.0,
    "upper_case_share": 6.0,
    "number_share": 4.0,
    "exclaimed_share": 4.0,
    "stutter_share": 8.0,
    "short_word_share": -1.0,
    "ends_sentence": -0.5,
    "is_duplicate": 3.0,
}
UNTRAINED_MODEL = crf.ChainModel(np.array(list(INITIAL_WEIGHTS.values())), np.eye(2))

_RUN_LINES = 4
_CHAIN_LINES = 16
_PRIOR_STRENGTH = 0.5
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityThresholds:
    """Word count, repetition and content ratio thresholds that a document must meet to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_lines: int = 12_000,
    label: str = "quality",
    text: str = "text",
    key: str = "doc_id",
) -> crf.ChainModel:
    """Train the line classifier on at most `max_lines` lines from at most `max_documents` labelled documents.

    Lines inherit their document's label: content if it is good, boilerplate if it is bad (0). Short segments from
    different documents are concatenated so that the model also learns transitions between the two classes.
    Returns `UNTRAINED_MODEL` unless the sample contains both classes.
    """
    sample_df = labelled_sample(docs, labels, label, max_documents, text, key)
    lines_df = sample_df.select(
        "label",
        "draw",
        map_chunks(_extract_features_batch, "array<array<double>>", "content").alias(
            "lines"
        ),
    )
    lines_df = lines_df.select(
        "label", "draw", F.posexplode("lines").alias("line", "features")
    )
    segment_hash = F.xxhash64("draw", F.floor(F.col("line") / _RUN_LINES))
    sampled_lines = (
        lines_df.orderBy(segment_hash, "label", "line").limit(max_lines).collect()
    )
    is_boilerplate = np.array([1 - line.label for line in sampled_lines])
    if len(set(is_boilerplate)) < 2:
        return UNTRAINED_MODEL
    features = np.array([line.features for line in sampled_lines])
    return crf.fit(
        UNTRAINED_MODEL,
        features,
        is_boilerplate,
        np.arange(len(sampled_lines)) % _CHAIN_LINES,
        _PRIOR_STRENGTH,
    )


def evaluate_quality(
    docs: DataFrame,
    model: crf.ChainModel = UNTRAINED_MODEL,
    thresholds: QualityThresholds = QualityThresholds(),
    text: str = "text",
) -> DataFrame:
    """Add count metrics, `boilerplate_lines` (zero-based), `content_share`, `base_failed` and `kept` to each document.

    The metrics count words (`n_words`), their code points (`word_chars`), symbols (`n_symbols`), duplicates of an
    earlier line (`n_dup_lines`) and words in a repeated trigram (`n_repeat_words`). `base_failed` depends only on
    these counts. A null or empty text has no words or content and is not kept. Each row is evaluated independently
    on its full text, so duplicate rows get the same result. Empty input produces empty output. Input columns are
    preserved unless an added column has the same name.
    """
    added_columns = [
        *_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "content_share",
        "boilerplate_lines",
    ]
    return restore_columns(
        _add_quality_columns(docs, model, thresholds, text), docs, *added_columns
    )


def drop_low_quality(
    docs: DataFrame,
    model: crf.ChainModel = UNTRAINED_MODEL,
    thresholds: QualityThresholds = QualityThresholds(),
    text: str = "text",
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as kept, unchanged."""
    return restore_columns(
        _add_quality_columns(docs, model, thresholds, text).where("kept"), docs
    )


def _add_quality_columns(
    docs: DataFrame, model: crf.ChainModel, thresholds: QualityThresholds, text: str
) -> DataFrame:
    schema = (
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        + ", content_share double, boilerplate_lines array<int>"
    )
    metrics_df = set_aside(
        docs,
        found=map_chunks(
            partial(_compute_quality_metrics, model), schema, text_or_empty(text)
        ),
    ).select("*", "found.*")
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    has_enough_content = F.col("content_share") >= thresholds.min_content_share
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & has_enough_content}
    )


class _Lines:
    """The non-blank lines of a batch of texts, with each line's source `row`, line `number` and word aggregates."""

    def __init__(self, texts: pa.Array):
        lines_per_text = pc.split_pattern(texts, "\n")
        all_lines = lines_per_text.flatten()
        self.words = split_words(all_lines)
        self.first_word, self.n_words = find_runs(self.words.row)
        nonblank_indices = self.words.row[self.first_word]
        self.row = pc.list_parent_indices(lines_per_text).to_numpy()[nonblank_indices]
        self.number = nonblank_indices - lines_per_text.offsets.to_numpy()[self.row]

        self.is_duplicate = np.ones(len(nonblank_indices), bool)
        self.is_duplicate[
            np.unique(
                _dictionary_encode(all_lines)[nonblank_indices] * len(texts) + self.row,
                return_index=True,
            )[1]
        ] = False
        data, offsets = flatten_bytes(self.words.vocabulary)
        self.symbols = np.diff(
            np.searchsorted(np.flatnonzero(np.isin(data, list(SYMBOLS))), offsets)
        )

    def total(self, vocabulary_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum `vocabulary_values`, which has one value per vocabulary entry, over the words of each line."""
        return np.add.reduceat(
            np.asarray(vocabulary_values)[self.words.code],
            self.first_word,
            dtype=np.int64,
        )

    def features(self) -> np.ndarray:
        """Return the feature matrix: one row per line, with columns in `INITIAL_WEIGHTS` order."""
        vocabulary = self.words.vocabulary
        word_ids = self.words.code
        repeats_previous = word_ids == np.roll(word_ids, 1)
        repeats_previous[self.first_word] = False
        last_words = vocabulary.take(word_ids[self.first_word + self.n_words - 1])
        feature_values = {
            "constant": np.ones(len(self.row)),
            "log_words": np.log(np.minimum(self.n_words, 100)),
            "symbol_share": self.total(self.symbols > 0) / self.n_words,
            "separator_share": self.total(pc.is_in(vocabulary, pa.array(SEPARATORS)))
            / self.n_words,
            "upper_case_share": self.total(pc.utf8_is_upper(vocabulary)) / self.n_words,
            "number_share": self.total(
                pc.utf8_is_digit(pc.utf8_slice_codeunits(vocabulary, 0, 1))
            )
            / self.n_words,
            "exclaimed_share": self.total(pc.ends_with(vocabulary, "!")) / self.n_words,
            "stutter_share": np.add.reduceat(
                repeats_previous, self.first_word, dtype=np.int64
            )
            / self.n_words,
            "short_word_share": self.total(np.isin(pc.utf8_length(vocabulary), (2, 3)))
            / self.n_words,
            "ends_sentence": np.asarray(
                pc.match_substring_regex(last_words, "[.?。][\"')»”]*$")
            ),
            "is_duplicate": self.is_duplicate,
        }
        return np.column_stack([feature_values[name] for name in INITIAL_WEIGHTS])

    def repeat_words(self) -> np.ndarray:
        """Count the words in each line that belong to a trigram occurring more than once in the same text."""
        word_rows = np.repeat(self.row, self.n_words)
        word_ids = self.words.code
        starts = np.flatnonzero(word_rows[:-2] == word_rows[2:])
        ngram_ids = word_rows[starts]
        for shift in range(3):
            ngram_ids = _dictionary_encode(
                pa.array(
                    ngram_ids * len(self.words.vocabulary) + word_ids[starts + shift]
                )
            )
            is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
            starts = starts[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
        in_repeated_trigram = np.zeros(len(word_ids), bool)
        in_repeated_trigram[starts[:, None] + np.arange(3)] = True
        return np.add.reduceat(in_repeated_trigram, self.first_word, dtype=np.int64)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _extract_features_batch(texts: pa.Array) -> pa.Array:
    lines = _Lines(texts)
    vectors = pa.FixedSizeListArray.from_arrays(
        lines.features().ravel(), len(INITIAL_WEIGHTS)
    )
    return to_list_array(lines.row, vectors.cast(pa.list_(pa.float64())), len(texts))


def _compute_quality_metrics(model: crf.ChainModel, texts: pa.Array) -> pa.Array:
    lines = _Lines(texts)
    positions = np.arange(len(lines.row)) - np.repeat(*find_runs(lines.row))
    is_boilerplate = crf.viterbi(model, lines.features(), positions) == 1

    def sum_per_text(line_values: np.ndarray) -> np.ndarray:
        return np.bincount(lines.row, line_values, len(texts)).astype(np.int64)

    n_words = sum_per_text(lines.n_words)
    return to_struct_array(
        n_words=n_words,
        word_chars=sum_per_text(lines.total(pc.utf8_length(lines.words.vocabulary))),
        n_symbols=sum_per_text(lines.total(lines.symbols)),
        n_dup_lines=sum_per_text(lines.is_duplicate),
        n_repeat_words=sum_per_text(lines.repeat_words()),
        content_share=sum_per_text(lines.n_words * ~is_boilerplate)
        / np.maximum(n_words, 1),
        boilerplate_lines=to_list_array(
            lines.row[is_boilerplate],
            lines.number[is_boilerplate].astype(np.int32),
            len(texts),
        ),
    )
