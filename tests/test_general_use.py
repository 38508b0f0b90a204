"""Test operators on a non-fleet schema, where a composite key must behave like a single-column key."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from holdfast import operators as ops
from tests.comparison import rows
from tests.fleet import at, create_df

SCHEMA = (
    "region string, shop int, step int, seen timestamp_ntz, op string, amount int, wanted int, "
    "holder string, token string, address string"
)


def build_stock_snapshot(log, keys):
    return log.groupBy(*keys).agg(
        F.min("amount").alias("amount"), F.lit(0).alias("revision")
    )


CASES = {
    "latest_state": lambda log, keys: ops.latest_state(log, keys, "step"),
    "current_lives": lambda log, keys: ops.current_lives(log, keys, "step"),
    "change_feed": lambda log, keys: ops.change_feed(log, keys, "step", value="amount"),
    "value_history": lambda log, keys: ops.value_history(
        log, keys, "step", ts="seen", value="amount"
    ),
    "expired_versions": lambda log, keys: ops.expired_versions(log, keys, "step", 2),
    "assign_sequence": lambda log, keys: ops.assign_sequence(
        log, keys, "step", "op", "amount"
    ),
    "ownership_terms": lambda log, keys: ops.ownership_terms(
        log, keys, "step", ts="seen"
    ).drop("predecessor"),
    "fence_writes": lambda log, keys: ops.fence_writes(
        log.where("step % 2 = 0"), log.where("step < 40"), keys, "step"
    ),
    "heartbeat_sessions": lambda log, keys: ops.heartbeat_sessions(
        log, keys, "seen", timedelta(seconds=4)
    ),
    "exact_percentiles": lambda log, keys: ops.exact_percentiles(
        log, keys, "amount", {"median": 50}
    ),
    "upsert": lambda log, keys: ops.upsert(
        build_stock_snapshot(log, keys), log, keys, "step", version="revision"
    ),
    "replay_compare_and_set": lambda log, keys: (
        ops.replay_compare_and_set(
            build_stock_snapshot(log, keys),
            log,
            keys,
            "step",
            "wanted",
            version="revision",
        ).verdicts
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_sliced_composite_key_matches_unsliced_single_key(spark, slicing_spark, name):
    choice = random.Random(9).choice
    log = []
    for step in range(1, 80):
        call = (
            choice(["NEXT", "NEXT", "SET", "DELETE"]),
            choice([None, 1, 2]),
            choice([0, step - 1, step - 2]),
        )
        log.append(
            (
                choice("ab"),
                choice([1, 2]),
                step,
                at(step),
                *call,
                choice([None, "A", "B"]),
                choice("xy"),
                "host",
            )
        )

    def run_operator(session, keys):
        df = create_df(session, SCHEMA, log).withColumn(
            "key", F.concat("region", "shop")
        )
        result = CASES[name](df.drop(*{"key", "region", "shop"} - set(keys)), keys)
        return rows(result.select(F.concat(*keys), *result.drop(*keys).columns))

    assert (
        run_operator(slicing_spark, ["region", "shop"])
        == run_operator(spark, ["key"])
        != []
    )
