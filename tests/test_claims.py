"""Test that parallel claim replay matches sequential replay."""

import random

import pytest

from holdfast.operators import replay_claims
from tests.comparison import rows
from tests.fleet import at, create_df


def replay_sequentially(calls, sessions):
    owner, owners = None, []
    for seq, (second, holder) in enumerate(calls):
        owner_is_active = any(
            name == owner and start <= second <= end for name, start, end in sessions
        )
        if holder is None or not owner_is_active:
            owner = holder
        owners.append((seq, owner))
    return owners


def contended():
    rng = random.Random(5)
    calls = [
        (second + rng.choice([0, 0, 0, -30, 30]), rng.choice([*"ABCDEF" * 6, None]))
        for second in range(200)
    ]
    sessions = [
        (name, start, start + rng.randrange(39))
        for name in "ABCDE"
        for start in range(0, 200, 40)
    ]
    return calls, sessions


def one_long_reign():
    """Give every caller a long session, so comparing each claim with all later ones would be quadratic."""
    calls = [(second, f"H{second}") for second in range(700)]
    return calls, [(holder, second, second + 600) for second, holder in calls]


def two_rivals():
    """Alternate claims between two holders that stay active, so the final owner depends on the first claim."""
    return [(second, "AB"[second % 2]) for second in range(100)], [
        ("A", 0, 100),
        ("B", 0, 100),
    ]


def many_short_sessions():
    calls = [(0, "A"), *[(10 * i, "B") for i in range(1, 90)]]
    return calls, [("A", 10 * i, 10 * i + 1) for i in range(80)]


@pytest.mark.parametrize(
    "scenario", [contended, one_long_reign, two_rivals, many_short_sessions]
)
def test_replay_claims_matches_sequential_replay(spark_with, scenario):
    spark = spark_with({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    calls, sessions = scenario()
    log = [
        ("job", seq, at(second), holder) for seq, (second, holder) in enumerate(calls)
    ]
    session_rows = [(holder, at(start), at(end)) for holder, start, end in sessions]
    sessions_df = create_df(
        spark,
        "holder string, started_at timestamp_ntz, expires_at timestamp_ntz",
        session_rows,
    )
    result = replay_claims(
        create_df(
            spark,
            "key string, seq bigint, ts timestamp_ntz, holder string",
            log + log[::9],
        ),
        lambda holders: sessions_df.join(holders, "holder"),
        "key",
        "seq",
    )
    assert rows(result, "seq", "owner") == replay_sequentially(calls, sessions)
