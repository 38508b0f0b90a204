"""Test failover cause classification."""

from collections import defaultdict
from datetime import datetime

from holdfast.functions.states import SESSION_TTL
from holdfast.plans import failover_cause_groups, failover_gaps
from tests.comparison import rows
from tests.fleet import (
    at,
    make_heartbeats,
    make_log_rows,
    generate_messy_fleet,
    write_tables,
)


def test_classifies_each_failover_cause(spark, tmp_path):
    """Each lock and its first holder are named after the expected cause of the failover at second 100."""
    heartbeats = {
        "UNKNOWN": [],
        "PLANNED_STOP": make_heartbeats("PLANNED_STOP", 95)
        + make_heartbeats("PLANNED_STOP", 101, op="DESTROY"),
        "LOCK_FLAP": make_heartbeats("LOCK_FLAP", 95, 104),
        "HANDOVER": make_heartbeats("HANDOVER", 95, 104),
        "SHARED_HOST": make_heartbeats("SHARED_HOST", 85, host="rack")
        + make_heartbeats("neighbour", 79, host="rack"),
        "BRIEF_OUTAGE": make_heartbeats("BRIEF_OUTAGE", 85, 103)
        + make_heartbeats("BRIEF_OUTAGE", 94, ok=False),
        "CUT_OFF": make_heartbeats("CUT_OFF", 85)
        + make_heartbeats("CUT_OFF", 94, ok=False),
        "PAUSE": make_heartbeats("PAUSE", 85, 130),
        "PAUSE zombie": make_heartbeats("PAUSE zombie", 85),
        "CRASH": make_heartbeats("CRASH", 85, host="other")
        + make_heartbeats("survivor", 85, 94, 103, 112, 121, 130, host="other"),
    }
    states = []
    for name in heartbeats:
        successor = name if name == "LOCK_FLAP" else "standby"
        for second, holder, token in [
            (0, name, "old"),
            (100, None, None),
            (102, successor, "new"),
        ]:
            states.append(
                {"resource": name, "ts": at(second), "holder": holder, "token": token}
            )
    data_dir = write_tables(
        tmp_path,
        leader_log=make_log_rows(*states),
        heartbeats=[call for calls in heartbeats.values() for call in calls],
        counter_calls=make_log_rows(
            {"seq": 999, "job_id": "PAUSE zombie", "op": "NEXT", "token": "old"}
        ),
    )
    causes = dict(rows(failover_cause_groups(spark, data_dir), "resource", "cause"))
    assert causes == {name: name.split()[0] for name in heartbeats}


def test_failover_causes_match_row_by_row_reference_on_messy_data(
    slicing_spark, tmp_path
):
    fleet = generate_messy_fleet(seed=6)
    data_dir = write_tables(tmp_path, **fleet)
    call_times = defaultdict(list)
    for call in fleet["heartbeats"]:
        call_type = (
            "failed"
            if not call["ok"]
            else "stop" if call["op"] == "DESTROY" else "beat"
        )
        call_times[call["holder"], call_type].append(call["ts"])

    def get_expected_cause(failover):
        holder = failover.old_holder
        lost_at = failover.lost_at
        last_heartbeat = max(
            (ts for ts in call_times[holder, "beat"] if ts <= lost_at), default=None
        )
        next_heartbeat = min(
            (ts for ts in call_times[holder, "beat"] if ts > lost_at),
            default=datetime.max,
        )
        if last_heartbeat is None:
            return "UNKNOWN"
        if any(
            last_heartbeat <= ts <= lost_at + SESSION_TTL
            for ts in call_times[holder, "stop"]
        ):
            return "PLANNED_STOP"
        if next_heartbeat <= last_heartbeat + SESSION_TTL:
            return "LOCK_FLAP" if holder == failover.new_holder else "HANDOVER"
        if failover.silent_on_host > 1:
            return "SHARED_HOST"
        if any(last_heartbeat < ts <= lost_at for ts in call_times[holder, "failed"]):
            return "BRIEF_OUTAGE" if next_heartbeat < datetime.max else "CUT_OFF"
        return (
            "PAUSE"
            if next_heartbeat < datetime.max or failover.wrote_after_takeover
            else "CRASH"
        )

    failovers = failover_cause_groups(slicing_spark, data_dir).collect()
    assert sorted((row.start_seq,) for row in failovers) == rows(
        failover_gaps(slicing_spark, data_dir), "start_seq"
    )
    assert [row.cause for row in failovers] == [
        get_expected_cause(row) for row in failovers
    ]
