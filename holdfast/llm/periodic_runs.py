"""Detect and remove consecutively repeated word sequences, typical of looping model output and spam."""

import re
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from holdfast.llm.chunks import map_chunks
from holdfast.llm.frames import WORD_PATTERN, restore_columns, set_aside, text_or_empty
from holdfast.llm.squares import Run, PeriodicRunDetector

_FIND_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
_REMOVE_RESULT_SCHEMA = "rest string, spans array<struct<start: bigint, end: bigint>>"


def find_periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6, text: str = "text"
) -> DataFrame:
    """Add each text's word count (`n_words`), its `runs` sorted by start and period, and the `collapsed` text.

    A run (`start`, `length`, `period`) is a maximal span of words with that minimal period, covering at least
    `min_repeats` periods and `min_words` words. Runs may overlap or nest. Collapsing drops every word that falls
    in a run after its first period and joins the rest with single spaces. Words are split on ASCII whitespace
    and compared without normalization. Each text is read once, within its partition, with no shuffle.

    Null and empty texts have no words and no runs. Texts are searched in full, with no limit on length or period.
    Duplicate rows get the same result. Empty input produces empty output, and input columns are preserved unless an
    output column has the same name.
    """
    _validate_min_repeats(min_repeats)
    arrow_type = to_arrow_type(StructType.fromDDL(_FIND_RESULT_SCHEMA))

    def detect_runs(content: bytes) -> tuple[int, list[Run], bytes]:
        words = content.split()
        runs = _find_long_runs(words, min_repeats, min_words)
        return (
            len(words),
            runs,
            b" ".join(
                chain.from_iterable(
                    words[gap] for gap in _gap_slices(_find_repeated_spans(runs))
                )
            ),
        )

    def detect_runs_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(detect_runs, texts.cast(pa.large_binary()).to_pylist()), arrow_type
        )

    with_results = set_aside(
        docs,
        found=map_chunks(detect_runs_batch, _FIND_RESULT_SCHEMA, text_or_empty(text)),
    )
    return restore_columns(with_results.select("*", "found.*"), docs, *arrow_type.names)


def remove_periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6, text: str = "text"
) -> DataFrame:
    """Remove repetitions from each text and add the `removed` spans, as code point offsets into the original.

    Drops the same words as `find_periodic_runs`, each with its preceding whitespace. Everything else is preserved,
    including line breaks and indentation, so a text without runs is unchanged. Spans are end-exclusive and never
    overlapping or adjacent.

    Null and empty texts are returned unchanged, with no spans. Long texts, duplicate rows, empty input and input
    columns are handled as in `find_periodic_runs`.
    """
    _validate_min_repeats(min_repeats)
    arrow_type = to_arrow_type(StructType.fromDDL(_REMOVE_RESULT_SCHEMA))

    def remove_repeats(content: bytes) -> tuple[str | None, list[tuple[int, int]]]:
        if not (runs := _find_long_runs(content.split(), min_repeats, min_words)):
            return None, []
        decoded = content.decode()
        word_ends = [word.end() for word in re.finditer(WORD_PATTERN, decoded)]
        spans = [
            (word_ends[start - 1], word_ends[end - 1])
            for start, end in _find_repeated_spans(runs)
        ]
        return "".join(decoded[gap] for gap in _gap_slices(spans)), spans

    def remove_repeats_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_repeats, texts.cast(pa.large_binary()).to_pylist()), arrow_type
        )

    with_results = docs.withColumn(
        "removed",
        map_chunks(remove_repeats_batch, _REMOVE_RESULT_SCHEMA, text_or_empty(text)),
    )
    return with_results.withColumns(
        {text: F.coalesce("removed.rest", text), "removed": F.col("removed.spans")}
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the most repeats, compared exactly, or null if there are no runs. Ties go to the first."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def _validate_min_repeats(min_repeats: int) -> None:
    if min_repeats < 2:
        raise ValueError(
            f"a run repeats its period at least twice, not {min_repeats} times"
        )


def _find_long_runs(words: list[bytes], min_repeats: int, min_words: int) -> list[Run]:
    detector = PeriodicRunDetector()
    detector.extend(words)
    return [
        run
        for run in detector.runs()
        if run.length >= max(min_words, min_repeats * run.period)
    ]


def _find_repeated_spans(runs: list[Run]) -> list[tuple[int, int]]:
    """Return the sorted, merged word spans covered by each run after its first period."""
    merged = []
    for start, end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        if merged and start <= merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged


def _gap_slices(spans: list[tuple[int, int]]) -> list[slice]:
    """Return slices for the gaps before, between and after the sorted `spans`."""
    return list(
        map(
            slice,
            [0, *(end for _, end in spans)],
            [*(start for start, _ in spans), None],
        )
    )
