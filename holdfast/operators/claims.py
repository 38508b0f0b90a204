"""Replay ownership claims on keys, where an owner holds a key for as long as its session is active.

Whether a claim succeeds depends on the key's current owner, which depends on all earlier claims. To avoid
processing each key's calls sequentially in one task, the replay computes every call's successor in parallel: the
next call to succeed if this one did. The successful calls are the successor chain from the key's first call.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import is_distinct_from
from holdfast.operators.graphs import shortest_paths
from holdfast.operators.joins import as_of, as_of_timeline, lookup
from holdfast.operators.measures import Following, LastKnown, RunningCount, RunningMax
from holdfast.operators.timeline import Timeline
from holdfast.session import materialize

# Each block in the index spans 2 ** BLOCK_BITS blocks of the level below.
BLOCK_BITS = 3
_NEVER = 2**63 - 1


def replay_claims(
    calls_df: DataFrame,
    get_sessions: Callable[[DataFrame], DataFrame],
    key: str,
    order_col: str,
) -> DataFrame:
    """Add the key's resulting `owner` to each distinct call. A call was rejected if `owner` is not its `holder`.

    A call with a holder claims the key at its `ts`, and fails if another holder owns the key and has a session
    that covers that time, bounds inclusive. A call without a holder always releases the key. `get_sessions` is
    called once, with only the holders whose claim is directly followed by a different holder's.
    """
    timeline = Timeline.of(calls_df, key, order_col)
    sequenced_df = timeline.scan(
        calls_df, distinct=True, _turn=RunningCount(), _next_holder=Following("holder")
    )
    is_challenged = F.coalesce(F.col("holder") != F.col("_next_holder"), F.lit(False))
    sequenced_df = materialize(
        sequenced_df.select(
            *calls_df.columns, "_turn", is_challenged.alias("_challenged")
        )
    )

    call_number = F.col("_turn")
    successor = F.when(
        F.col("_challenged"), F.coalesce("_successor", F.lit(_NEVER))
    ).otherwise(call_number + 1)
    sequenced_df = sequenced_df.join(
        _find_successors(sequenced_df, get_sessions, key), [key, "_turn"], "left"
    ).withColumn("_successor", successor)
    sequenced_df = timeline.scan(
        sequenced_df, _reach=RunningMax("_successor", before=True)
    )
    is_contested = F.coalesce(F.col("_reach") > call_number, F.lit(False))
    sequenced_df = materialize(
        sequenced_df.select(
            *calls_df.columns, "_turn", "_successor", is_contested.alias("_contested")
        )
    )

    # A call that no earlier call could block always succeeds, so only the contested segments need traversing.
    segments_df = sequenced_df.where("_contested OR _successor > _turn + 1").select(
        key, "_turn", "_successor", "_contested"
    )
    sequenced_df = sequenced_df.join(
        _follow_successors(segments_df, key).withColumn("_on_chain", F.lit(True)),
        [key, "_turn"],
        "left",
    )
    new_owner = F.when(~F.col("_contested") | F.col("_on_chain"), F.struct("holder"))
    return timeline.scan(sequenced_df, _owner=LastKnown(new_owner)).select(
        *calls_df.columns, F.col("_owner.holder").alias("owner")
    )


def _follow_successors(segments_df: DataFrame, key: str) -> DataFrame:
    """Return the contested calls that are reachable from an uncontested call along successor edges."""
    call_node = F.struct(key, "_turn")
    successor_node = F.struct(key, F.col("_successor").alias("_turn"))
    zero_hops = F.lit(0).alias("hops")
    edges_df = segments_df.select(
        call_node.alias("src"), successor_node.alias("dst"), zero_hops
    )
    contested_df = segments_df.where("_contested").select(call_node.alias("dst"))
    uncontested_df = segments_df.where("NOT _contested").select(
        call_node.alias("node"), zero_hops, F.lit(0).alias("source")
    )
    return shortest_paths(
        lookup(edges_df, contested_df, "dst", "left_semi"), uncontested_df
    ).select("node.*")


def _find_successors(
    sequenced_df: DataFrame, get_sessions: Callable[[DataFrame], DataFrame], key: str
) -> DataFrame:
    """For each challenged claim, find the first later call that its holder would not block; no row if there is none.

    Each search probes a few index blocks per iteration and skips those fully covered by one of the holder's
    sessions. It ascends a level if it skipped them all, and otherwise descends into the first unskipped block.
    A long ownership therefore costs a logarithmic number of comparisons rather than one per blocked call.
    """
    block_index_df = materialize(_build_block_index(sequenced_df, key))
    challenged_df = sequenced_df.where("_challenged")
    sessions_df = get_sessions(challenged_df.select("holder").distinct())
    session_bounds_df = materialize(
        sessions_df.select(
            "holder", F.col("started_at").alias("_earliest"), "expires_at"
        )
    )
    timeline = as_of_timeline(
        challenged_df.withColumnRenamed("ts", "_earliest"),
        session_bounds_df,
        "holder",
        "_earliest",
    )
    is_blocked = (F.col("state.expires_at") >= F.col("_latest")) & ~F.col("_frees")
    can_skip = F.coalesce(
        is_blocked & is_distinct_from(F.col("holder"), F.col("_sole_holder")),
        F.lit(False),
    )
    search_cols = [key, "_turn", "holder", "_level", "_from", "_width"]
    level = F.col("_level")
    start_block = F.col("_from")
    width = F.col("_width")
    stop_block = F.col("_stop")
    first_parent = F.shiftright(start_block, BLOCK_BITS)
    parents = F.sequence(first_parent, first_parent + width - 1)
    searches_df = challenged_df.withColumns(
        {"_level": F.lit(0), "_from": F.col("_turn") + 1, "_width": F.lit(2)}
    )
    successor_dfs = []
    while True:
        probes_df = searches_df.select(
            *search_cols, F.explode(parents).alias("_parent")
        )
        probes_df = lookup(
            probes_df, block_index_df, [key, "_level", "_parent"], "inner"
        ).where("_block >= _from")
        relevant_sessions_df = lookup(
            session_bounds_df,
            searches_df.select("holder").distinct(),
            "holder",
            "left_semi",
        )
        results_df = materialize(
            as_of(
                probes_df,
                relevant_sessions_df,
                "holder",
                "_earliest",
                timeline=timeline,
            )
            .groupBy(*search_cols)
            .agg(
                F.min(F.when(~can_skip, F.col("_block"))).alias("_stop"),
                F.max("_block").alias("_last"),
            )
        )
        successor_dfs.append(
            results_df.where((level == 0) & stop_block.isNotNull()).select(
                key, "_turn", stop_block.alias("_successor")
            )
        )

        should_descend = stop_block.isNotNull() & (level > 0)
        should_ascend = stop_block.isNull() & (
            F.col("_last") + 1 == F.shiftleft(first_parent + width, BLOCK_BITS)
        )
        # Block skipping is ineffective for a holder with many short sessions, so double the width on each level 0 miss.
        searches_df = results_df.where(should_descend | should_ascend).withColumns(
            {
                "_level": F.when(should_descend, level - 1).otherwise(level + 1),
                "_from": F.when(
                    should_descend, F.shiftleft(stop_block, BLOCK_BITS)
                ).otherwise(first_parent + width),
                "_width": F.when(should_ascend & (level == 0), width * 2).otherwise(
                    width
                ),
            }
        )
        if searches_df.isEmpty():
            return reduce(DataFrame.unionByName, successor_dfs)


def _build_block_index(sequenced_df: DataFrame, key: str) -> DataFrame:
    """Index the time range of every searchable block of consecutive calls. Level 0 blocks hold one call each."""
    top_level = F.floor((F.length(F.bin("_turn")) - 1) / BLOCK_BITS).cast("int")
    return (
        sequenced_df.withColumn("_level", F.explode(F.sequence(F.lit(0), top_level)))
        .groupBy(
            key,
            "_level",
            F.expr(f"shiftright(_turn, _level * {BLOCK_BITS})").alias("_block"),
        )
        .agg(
            F.min("ts").alias("_earliest"),
            F.max("ts").alias("_latest"),
            F.bool_or(F.col("holder").isNull()).alias("_frees"),
            F.when(F.min("holder") == F.max("holder"), F.min("holder")).alias(
                "_sole_holder"
            ),
        )
        .withColumn("_parent", F.shiftright("_block", BLOCK_BITS))
    )
