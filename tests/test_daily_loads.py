"""Test that daily loads match a full load for any batch boundaries, at a cost that scales with batch size."""

import random

import pytest

from holdfast import jobs
from holdfast.jobs import histories
from holdfast.session import materialize
from holdfast.sources.batches import split_daily_deliveries
from holdfast.sources.inputs import read_table
from holdfast.sources.tables import Outputs
from tests.comparison import assert_matches_sql, rows, count_scanned_rows
from tests.fleet import at, make_heartbeats, create_df, make_log_rows, write_tables
from tests.interruption import Stopped, stop_at

SECONDS_PER_DAY = 86_400


def generate_rows_around_midnight(seed):
    """Generate rows spanning midnight, many of which arrive slightly late."""
    rng = random.Random(seed)

    def make_row(index):
        second = SECONDS_PER_DAY - 300 + 2 * index
        return {
            "ts": at(second),
            "received_at": at(second + rng.choice([0, 0, 0, 30, 200])),
            "resource": rng.choice("xy"),
            "path": rng.choice("abcdefgh"),
            "holder": rng.choice("AAAAAAAAB"),
            "address": rng.choice(
                [None, None, None, "one", "one", "one", "one", "two"]
            ),
            "op": rng.choice(["RENEW"] * 20 + ["DESTROY", "DELETE"]),
            "ok": rng.random() < 0.8,
        }

    log = make_log_rows(*map(make_row, range(300)))
    lock_states = [
        state | {"holder": None} if state["op"] == "DELETE" else state for state in log
    ]
    return {
        "leader_log": lock_states + lock_states[::7],
        "heartbeats": log + log[::7],
        "kv_changes": log,
    }


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.incremental_snapshot_merge, "entries"),
        (jobs.leader_history_run, "terms"),
        (jobs.session_tracking_run, "sessions"),
    ],
)
def test_partially_loaded_day_resumes_after_interruption(
    spark, tmp_path, out, job, table
):
    def write_inputs_as_of(second):
        tables = {
            name: [row for row in log if row["received_at"] <= at(second)]
            for name, log in generate_rows_around_midnight(1).items()
        }
        return write_tables(tmp_path / str(second), **tables)

    assert_matches_sql(
        job(spark, write_inputs_as_of(SECONDS_PER_DAY + 50), out.location),
        job,
        write_inputs_as_of(SECONDS_PER_DAY + 50),
    )
    with stop_at(table), pytest.raises(Stopped):
        job(spark, write_inputs_as_of(SECONDS_PER_DAY + 150), out.location)
    full_data_dir = write_inputs_as_of(2 * SECONDS_PER_DAY)
    assert (
        assert_matches_sql(job(spark, full_data_dir, out.location), job, full_data_dir)
        > 0
    )
    if table == "sessions":
        assert rows(out.table("errors").read()) == rows(
            read_table(spark, full_data_dir, "heartbeats").where("NOT ok")
        )


@pytest.mark.parametrize(
    ("job", "side_table", "table"),
    [
        (jobs.leader_history_run, "lock_states", "terms"),
        (jobs.session_tracking_run, "errors", "sessions"),
    ],
)
def test_history_is_not_published_if_side_table_write_fails(
    spark, tmp_path, out, job, side_table, table
):
    data_dir = write_tables(tmp_path / "input", **generate_rows_around_midnight(2))
    with stop_at(side_table, write=2), pytest.raises(Stopped):
        job(spark, data_dir, out.location)
    assert len(out.table(table).labels()) == 1
    assert assert_matches_sql(job(spark, data_dir, out.location), job, data_dir) > 0


def test_day_with_only_failed_heartbeats_advances_time_without_adding_sessions(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        heartbeats=make_heartbeats("A", 0, 9)
        + make_heartbeats("A", SECONDS_PER_DAY, ok=False),
    )
    assert rows(jobs.session_tracking_run(spark, data_dir), "beats", "end_reason") == [
        (2, "LAPSED")
    ]


def test_batch_contains_only_new_rows_unless_earlier_rows_are_backfilled(spark):
    loaded_labels = []

    def load_batches(*seconds):
        batches = split_daily_deliveries(
            create_df(spark, "received_at timestamp_ntz", zip(map(at, seconds))),
            loaded_labels,
        )
        loaded_labels.extend(batches)
        return [
            [(ts - at(0)).total_seconds() for (ts,) in rows(batch)]
            for batch in batches.values()
        ]

    assert load_batches(5, SECONDS_PER_DAY) == [[5], [SECONDS_PER_DAY]]
    assert load_batches(5, SECONDS_PER_DAY) == []
    assert load_batches(5, SECONDS_PER_DAY, SECONDS_PER_DAY + 1) == [
        [SECONDS_PER_DAY + 1]
    ]
    assert load_batches(4, 5, SECONDS_PER_DAY, SECONDS_PER_DAY + 1) == [[4, 5]]


@pytest.mark.parametrize(
    ("job", "load", "source", "table"),
    [
        (
            jobs.session_tracking_run,
            histories.load_session_calls,
            "heartbeats",
            "sessions",
        ),
        (jobs.leader_history_run, histories.load_lock_states, "leader_log", "terms"),
    ],
)
def test_extends_week_long_interval_without_rescanning_or_rewriting_history(
    spark_with, tmp_path, monkeypatch, job, load, source, table
):
    spark = spark_with({"spark.sql.adaptive.enabled": "false"})
    week_rows = make_heartbeats(
        "A", *range(0, 7 * SECONDS_PER_DAY, 10), resource="lock", address="host"
    )
    week_rows[-9]["received_at"] = at(7 * SECONDS_PER_DAY)
    short_interval_rows = [
        {**week_rows[n], "seq": -n, "holder": f"H{n}", "resource": f"R{n}"}
        for n in range(1, 500)
    ]
    data_dir = write_tables(tmp_path, **{source: week_rows + short_interval_rows})
    log = read_table(spark, data_dir, source)
    out = Outputs(spark)
    bounds = [0, 6 * SECONDS_PER_DAY, 7 * SECONDS_PER_DAY - 50, 7 * SECONDS_PER_DAY + 1]
    predicates = [
        f"received_at >= '{at(start)}' AND received_at < '{at(end)}'"
        for start, end in zip(bounds, bounds[1:])
    ]
    *earlier_batches, last_batch = (
        materialize(log.where(predicate)) for predicate in predicates
    )
    for number, batch in enumerate(earlier_batches):
        load(out, batch, f"part{number}")
    scanned_row_counts = []
    initial_row_count = out.table(table).read().count()

    def materialize_spy(df):
        scanned_row_counts.extend(count_scanned_rows(df))
        return materialize(df)

    monkeypatch.setattr(histories, "materialize", materialize_spy)
    load(out, last_batch, "last")
    assert max(scanned_row_counts) <= len(week_rows) / 7
    assert out.table(table).read().count() - initial_row_count <= 3
    assert (
        assert_matches_sql(getattr(histories, f"read_{table}")(out), job, data_dir)
        == 500
    )


def test_load_without_late_rows_skips_old_closed_terms(
    spark_with, tmp_path, monkeypatch
):
    spark = spark_with({"spark.sql.adaptive.enabled": "false"})
    scanned_row_counts = []
    states = make_log_rows(
        *[{"resource": f"R{n % 50}", "holder": f"H{n}"} for n in range(30_100)]
    )
    data_dir = write_tables(tmp_path, leader_log=states)
    out = Outputs(spark)
    log = read_table(spark, data_dir, "leader_log")
    histories.load_lock_states(out, log.where("seq <= 30000 AND seq != 77"), "first")

    def materialize_spy(df):
        scanned_row_counts.extend(count_scanned_rows(df))
        return materialize(df)

    with monkeypatch.context() as patch:
        patch.setattr(histories, "materialize", materialize_spy)
        histories.load_lock_states(
            out, materialize(log.where("seq > 30000")), "punctual"
        )
    # Each of the three files has one page that holds both its last closed terms and open terms.
    assert max(scanned_row_counts) <= 3 * 2000 + 50
    histories.load_lock_states(out, log.where("seq = 77"), "late")
    assert (
        assert_matches_sql(histories.read_terms(out), jobs.leader_history_run, data_dir)
        == 30_100
    )
