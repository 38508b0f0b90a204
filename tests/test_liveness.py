"""Tests that hot-key sessionization is exact for any slice boundaries and needs no extra heartbeat scan."""

import random
from itertools import accumulate

import pytest

from holdfast.functions.states import SESSION_TTL
from holdfast.operators.liveness import merge_spans, heartbeats_to_spans
from holdfast.operators.timeline import SLICE_ROWS_SETTING, Timeline
from tests.comparison import rows
from tests.fleet import at, create_df


def create_spans(spark, heartbeats):
    records = [(holder, at(second)) for holder, second in heartbeats]
    return heartbeats_to_spans(
        create_df(spark, "holder string, ts timestamp_ntz", records), "holder", "ts"
    )


def expected_sessions(holder, seconds):
    sessions = []
    for ts in map(at, sorted(set(seconds))):
        if not sessions or ts > sessions[-1][-1] + SESSION_TTL:
            sessions.append([])
        sessions[-1].append(ts)
    return [
        (holder, times[0], times[-1], times[-1] + SESSION_TTL, len(times))
        for times in sessions
    ]


def test_hot_key_sessionization_scans_heartbeats_once(slicing_spark):
    seconds = [*range(0, 200, 10), *range(300, 400, 11)]
    spans = create_spans(
        slicing_spark, [("calm", 5), *[("hot", second) for second in seconds]]
    )
    timeline = Timeline.of(spans, "holder", "started_at")
    rows_read = slicing_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    sessions = merge_spans(
        spans.mapInArrow(count_rows, spans.schema), "holder", SESSION_TTL, timeline
    )
    assert rows(sessions) == expected_sessions("calm", [5]) + expected_sessions(
        "hot", seconds
    )
    assert timeline.cuts and rows_read.value == len(seconds) + 1


@pytest.mark.parametrize(("slice_rows", "copies"), [(3, 1), (20, 1), (20, 100)])
def test_sessions_merge_across_slice_boundaries_and_deduplicate_heartbeats(
    spark_with, slice_rows, copies
):
    gaps = random.Random(0).choices([1, 9, 10, 11, 60], k=150)
    seconds = list(accumulate(gaps[:75] + [10] * 70 + gaps[75:]))
    heartbeats = [
        ("hot", second) for second in seconds + seconds[::7] + [seconds[100]] * copies
    ]
    spans = create_spans(
        spark_with({SLICE_ROWS_SETTING: str(slice_rows)}),
        [*heartbeats, (None, 0), (None, 10), ("calm", 5)],
    )
    timeline = Timeline.of(spans, "holder", "started_at")
    assert timeline.cuts.piled == (copies > slice_rows)
    expected = (
        expected_sessions(None, [0, 10])
        + expected_sessions("calm", [5])
        + expected_sessions("hot", seconds)
    )
    assert rows(merge_spans(spans, "holder", SESSION_TTL, timeline)) == expected
