"""Tests for square and periodic run detection, checked against a brute-force search over all periods and positions."""

import random
from itertools import pairwise, product

import pytest

from holdfast.llm.periodic_runs import (
    remove_periodic_runs,
    find_periodic_runs,
    most_repeated_run,
)
from holdfast.llm.squares import Run, PeriodicRunDetector
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_prose,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def reference_runs(words, min_repeats=2, min_words=2):
    """Find runs by brute force. Periods are tried in ascending order, so each span gets its smallest period."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for pos in range(len(words) - period + 1):
            if pos + period == len(words) or words[pos] != words[pos + period]:
                if (length := pos + period - start) >= max(
                    min_words, min_repeats * period
                ):
                    periods.setdefault((start, length), period)
                start = pos + 1
    return sorted(
        (Run(*span, period) for span, period in periods.items()),
        key=lambda run: run[::2],
    )


def reference_collapse(words, runs):
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def detect_runs(words):
    detector = PeriodicRunDetector()
    detector.extend(words)
    return detector.runs()


def loops_within_loops(seed):
    rng, words = random.Random(seed), []
    while len(words) < 300:
        words += rng.choices("abc", k=rng.randrange(4))
        unit = words[-rng.randint(1, 40) :]
        words += (unit * 6)[: rng.randrange(6 * len(unit) + 1)]
    return words


def test_detector_matches_reference_on_binary_strings_and_nested_repeats():
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for words in [
        *product("ab", repeat=13),
        *map(loops_within_loops, range(150)),
        fibonacci[-1],
    ]:
        assert detect_runs(words) == reference_runs(words)


def test_square_is_reported_on_completion_once_per_run():
    for words in map(loops_within_loops, range(20)):
        detector = PeriodicRunDetector()
        reported = [
            (size, square)
            for size, word in enumerate(words, 1)
            for square in detector.extend([word])
        ]
        squares = [
            Run(start, 2 * period, period) for start, _, period in reference_runs(words)
        ]
        assert sorted(reported) == sorted(
            (square.start + square.length, square) for square in squares
        )


def test_comparison_count_is_bounded_for_long_identical_runs(monkeypatch):
    original_is_suffix = PeriodicRunDetector._is_suffix
    calls = []
    monkeypatch.setattr(
        PeriodicRunDetector,
        "_is_suffix",
        lambda *args: calls.append(1) or original_is_suffix(*args),
    )
    assert detect_runs("a" * 10_000 + "b" + "a" * 10_000) == [
        (0, 10_000, 1),
        (10_001, 10_000, 1),
    ]
    assert len(calls) < 30 * 20_000


def test_find_periodic_runs_matches_reference_on_edge_cases_and_duplicates(spark):
    texts = [*EDGE_CASE_TEXTS, "a\u00a0a " * 5, "a\x0ba\ta\na\x0ca\ra"]
    texts += [" ".join(loops_within_loops(n // 2)) for n in range(30)]
    runs_df = check_and_drop_conflicting_columns(
        find_periodic_runs(with_conflicting_columns(create_documents(spark, texts)))
    )
    for text, row in zip(texts, sorted(runs_df.collect()), strict=True):
        words = [word.decode() for word in (text or "").encode().split()]
        runs = reference_runs(words, min_repeats=4, min_words=6)
        assert (row.n_words, row.runs, row.collapsed) == (
            len(words),
            runs,
            reference_collapse(words, runs),
        )
    assert find_periodic_runs(create_documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="at least twice"):
        find_periodic_runs(runs_df, min_repeats=1)


def test_most_repeated_run_handles_long_periods_and_picks_first_on_ties(spark):
    passage = " ".join(generate_prose(1, 30_000).split())
    texts = [
        f"start {' '.join([passage] * 4)}",
        "a b " * 6 + "c " * 6,
        "a b " * 6 + "c d e " * 6 + "c",
        "no run",
    ]
    runs_df = find_periodic_runs(create_documents(spark, texts)).withColumn(
        "best", most_repeated_run("runs")
    )
    assert rows(runs_df, "doc_id", "best") == [
        (0, (1, 120_000, 30_000)),
        (1, (0, 12, 2)),
        (2, (12, 19, 3)),
        (3, None),
    ]
    assert runs_df.where("doc_id = 0").first().collapsed == f"start {passage}"


def test_remove_periodic_runs_matches_reference_and_preserves_whitespace(spark):
    texts = [
        "Título\n\n  😀 go\tgo go\ngo go go\n    end \n",
        "  clean\n\ttext\n",
        *EDGE_CASE_TEXTS,
    ]
    texts += ["\n ".join(loops_within_loops(n // 2)) for n in range(20)]
    cleaned_df = check_and_drop_conflicting_columns(
        remove_periodic_runs(with_conflicting_columns(create_documents(spark, texts)))
    )
    actual = [row[1:] for row in rows(cleaned_df, "doc_id", "text", "removed")]
    assert actual[:2] == [("Título\n\n  😀 go\n    end \n", [(14, 29)]), (texts[1], [])]
    for text, (remainder, spans) in zip(texts, actual, strict=True):
        words = [word.decode() for word in (text or "").encode().split()]
        runs, removed = reference_runs(words, 4, 6), {
            pos for span in spans for pos in range(*span)
        }
        assert remainder == (
            text
            and "".join(char for pos, char in enumerate(text) if pos not in removed)
        )
        assert b" ".join(
            (remainder or "").encode().split()
        ).decode() == reference_collapse(words, runs)
        assert all(prev.end < curr.start for prev, curr in pairwise(spans))
    assert remove_periodic_runs(create_documents(spark, [])).count() == 0
