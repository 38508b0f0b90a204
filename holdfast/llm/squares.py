"""Online square (tandem repeat) detection in a word sequence, using catchers on dyadic blocks (after Kosolobov, 2015).

A square is a substring immediately followed by itself. For any period, its first half contains a full block of 2^k
words ending at a multiple of 2^k, where 2^(k+1) - 1 <= period <= 2^(k+2) - 2. Each completed block therefore gets a
*catcher*, which checks whether the block recurs as a suffix within that range of distances. Only a few catchers per
block size are active at a time, and each is checked only when the last word of its block is appended again.

A match is extended to the left to determine the position at which it would complete a square. If it does, the square
is reported and extended into a run for as long as subsequent words keep its period. Prefix hashes reduce a comparison
to one step, and every square is verified against the actual words. Processing n words takes O(n log² n) steps in
the worst case and about n for typical text.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable
from typing import NamedTuple

_MODULUS = 2**61 - 1
_BASE = 0x1E3779B97F4A7C15


class Run(NamedTuple):
    """A span of `length` words starting at index `start`, in which words `period` positions apart are equal."""

    start: int
    length: int
    period: int


class PeriodicRunDetector:
    """Incrementally tracks the maximal periodic runs in a stream of words."""

    def __init__(self):
        self._words, self._hashes = [], [0]
        # Block end offsets, keyed by the block's last word. Catchers for blocks with the same end share one entry.
        self._catchers: dict[Hashable, list[int]] = {}
        self._periods_due: dict[int, set[int]] = defaultdict(set)
        self._growing: dict[int, int] = {}
        self._finished: list[Run] = []

    def extend(self, words: Iterable[Hashable]) -> list[Run]:
        """Append words and return the squares they complete, excluding those that are part of a known run."""
        history = self._words
        hashes = self._hashes
        catchers = self._catchers
        squares = []
        for n_words, word in enumerate(words, start=len(history) + 1):
            if self._growing:
                self._end_runs_before(word)
            history.append(word)
            hashes.append((hashes[-1] * _BASE + hash(word)) % _MODULUS)
            active_ends = []
            for end in catchers.get(word, ()):
                if n_words - end <= 4 * (end & -end) - 2:
                    active_ends.append(end)
                    if n_words - end <= 2 or history[end - 2] == history[-2]:
                        self._compare_suffix(end)
            active_ends.append(n_words)
            catchers[word] = active_ends
            if n_words in self._periods_due:
                squares += self._confirm_squares()
        return squares

    def runs(self) -> list[Run]:
        """Return all maximal runs of at least two periods, each with its minimal period, sorted by start and period."""
        active_runs = [
            Run(start, len(self._words) - start, period)
            for period, start in self._growing.items()
        ]
        return sorted(
            self._finished + active_runs, key=lambda run: (run.start, run.period)
        )

    def _end_runs_before(self, word: Hashable) -> None:
        for period in [
            period for period in self._growing if self._words[-period] != word
        ]:
            start = self._growing.pop(period)
            self._finished.append(Run(start, len(self._words) - start, period))

    def _compare_suffix(self, end: int) -> None:
        """If the block ending at `end` matches the current suffix, schedule a check where the square would complete."""
        period = len(self._words) - end
        match_length = 1 << ((period + 1).bit_length() - 2)
        max_length = min(end, period)
        if self._is_in_run(end - 1, period) or not self._is_suffix(end, match_length):
            return
        while match_length < max_length:
            mid = (match_length + max_length + 1) // 2
            match_length, max_length = (
                (mid, max_length)
                if self._is_suffix(end, mid)
                else (match_length, mid - 1)
            )
        self._periods_due[end - match_length + 2 * period].add(period)

    def _confirm_squares(self) -> list[Run]:
        words = self._words
        n_words = len(self._words)
        squares = []
        for period in sorted(self._periods_due.pop(n_words)):
            start = n_words - 2 * period
            mid = n_words - period
            is_candidate = not self._is_in_run(start, period) and self._is_suffix(
                mid, period
            )
            if is_candidate and words[start:mid] == words[mid:]:
                self._growing[period] = start
                squares.append(Run(start, 2 * period, period))
        return squares

    def _is_in_run(self, position: int, period: int) -> bool:
        """Return whether an active run covers `position` and has a minimal period that divides `period`."""
        return any(
            period % min_period == 0 and start <= position
            for min_period, start in self._growing.items()
        )

    def _is_suffix(self, end: int, length: int) -> bool:
        hashes = self._hashes
        prefix_diff = (hashes[-1 - length] - hashes[end - length]) * pow(
            _BASE, length, _MODULUS
        )
        return (hashes[-1] - hashes[end] - prefix_diff) % _MODULUS == 0
