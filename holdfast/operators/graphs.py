"""Graph traversals of arbitrary depth over parent pointers and edges.

Advancing one hop per Spark job would take as many jobs as the longest chain has edges. These operators use path
doubling instead, and materialize each iteration to shared storage, so that losing an executor costs at most one
iteration. Each intermediate result is released as soon as the next one replaces it.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup
from holdfast.session import materialize, release

_WALK_COLUMNS = ["_next", "root", "length", "total"]


def follow_chains(
    nodes_df: DataFrame,
    node: Column,
    parent: Column,
    label: Column,
    near: Sequence[Column | str],
    weight: Column | None = None,
) -> DataFrame:
    """Follow `parent` from every unique `node` to its root, the first node whose parent is null or does not exist.

    Adds `root`, the non-null `label` of that node; `length`, the number of nodes on the path, including both
    endpoints; and `total`, the sum of their `weight`. All three are null if the walk enters a cycle.

    `near` is a sort order that tends to place a node close to its parent. Edges between nearby nodes are
    resolved within each task, which leaves few for the joins. It only affects performance.
    """
    zero = F.lit(0).cast("bigint")
    weight = zero if weight is None else F.coalesce(weight.cast("bigint"), zero)
    walks_df = nodes_df.withColumns(
        {
            "_node": node,
            "_next": parent,
            "root": label,
            "length": zero + 1,
            "total": weight,
        }
    )
    walks_df = materialize(
        _advance_walks_in_batches(
            walks_df.repartitionByRange(*near, "_node").sortWithinPartitions(*near)
        )
    )

    # Boundary nodes, which walks reach on leaving their batch, only point to each other and can be resolved separately.
    boundary_nodes_df = (
        walks_df.select(F.col("_next").alias("_node")).dropna().distinct()
    )
    boundary_walks_df = materialize(
        walks_df.join(boundary_nodes_df, "_node", "left_semi").select(
            "_node", *_WALK_COLUMNS
        )
    )
    unresolved_count = boundary_walks_df.where("_next IS NOT NULL").count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        boundary_walks_df = _materialize_iteration(
            boundary_walks_df, _extend_walks(boundary_walks_df, boundary_walks_df)
        )
        unresolved_count, previous_count = (
            boundary_walks_df.where("_next IS NOT NULL").count(),
            unresolved_count,
        )

    # Each iteration resolves the shortest remaining acyclic walk, so any walk still unresolved leads into a cycle.
    is_resolved = F.col("_next").isNull()
    result_cols = [
        F.when(is_resolved, F.col(name)).alias(name)
        for name in ("root", "length", "total")
    ]
    return _extend_walks(walks_df, boundary_walks_df).select(
        *nodes_df.columns, *result_cols
    )


def _advance_walks_in_batches(walks_df: DataFrame) -> DataFrame:
    """Advance every walk as far as possible within its Arrow batch.

    The task function is nested so that it is pickled by value and executors do not need this package installed.
    """

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx = np.arange(batch.num_rows)
            parent_idx = (
                pc.index_in(batch["_next"], batch["_node"], skip_nulls=True)
                .fill_null(-1)
                .to_numpy()
            )
            has_local_parent = parent_idx >= 0
            row_values = np.stack(
                [batch["length"].to_numpy(), batch["total"].to_numpy()]
            )
            # Pointer jumping: each row tracks an ancestor and the sums over the rows before it. Each step doubles the jump.
            ancestor_idx = np.where(has_local_parent, parent_idx, row_idx)
            path_sums = row_values * has_local_parent
            for _ in range(batch.num_rows.bit_length()):
                ancestor_idx, path_sums = (
                    ancestor_idx[ancestor_idx],
                    path_sums + path_sums[:, ancestor_idx],
                )
            has_cycle = has_local_parent[ancestor_idx]
            length, total = path_sums + row_values[:, ancestor_idx]
            last_idx = pa.array(ancestor_idx, mask=has_cycle)
            updates = {
                "_next": batch["_next"].take(last_idx),
                "root": batch["root"].take(last_idx),
                "length": pa.array(length, mask=has_cycle),
                "total": pa.array(total, mask=has_cycle),
            }
            yield pa.record_batch(
                {name: updates.get(name, batch[name]) for name in batch.schema.names}
            )

    return walks_df.mapInArrow(compress_paths, walks_df.schema.toNullable())


def _extend_walks(walks_df: DataFrame, boundary_walks_df: DataFrame) -> DataFrame:
    """Extend each unresolved walk with the boundary walk of its `_next` node, or mark it resolved if there is none."""
    next_walk = F.col("_onward")
    extended_df = lookup(
        walks_df.where("_next IS NOT NULL"),
        boundary_walks_df.select(
            F.col("_node").alias("_next"), F.struct(*_WALK_COLUMNS).alias("_onward")
        ),
        "_next",
    )
    extended_values = {"root": next_walk["root"]} | {
        name: F.try_add(name, next_walk[name]) for name in ("length", "total")
    }
    updates = {
        name: F.when(next_walk.isNull(), F.col(name)).otherwise(value)
        for name, value in extended_values.items()
    }
    extended_df = extended_df.withColumns(
        {"_next": next_walk["_next"], **updates}
    ).drop("_onward")
    return walks_df.where("_next IS NULL").unionByName(extended_df)


def _materialize_iteration(previous: DataFrame | None, df: DataFrame) -> DataFrame:
    materialized_df = materialize(df)
    if previous is not None:
        release(previous)
    return materialized_df


def shortest_paths(edges_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Compute shortest paths from distinct seeds (`node`, `hops`, `source`) over the edges (`src`, `dst`, `hops`).

    Returns every reachable node with its minimum hop count, breaking ties by the smallest source. Seeds with no
    outgoing edge are ignored. Each iteration relaxes the edges within sorted batches, materializes only the
    improved nodes, and then adds shortcut edges. This repeats until no distance improves.
    """
    edges_df = materialize(edges_df)
    seeds_df = seeds_df.join(
        edges_df.select(F.col("src").alias("node")).distinct(), "node", "left_semi"
    )
    distances_df = all_updates_df = materialize(
        seeds_df.withColumn("hops", F.col("hops").cast("bigint"))
    )
    while True:
        # On a tie the current distance sorts before the candidate, so only a strictly better candidate updates a node.
        candidates_df = _relax_edges_in_batches(edges_df, distances_df).withColumn(
            "_offered", F.lit(True)
        )
        best_df = _select_min_distances(
            distances_df.withColumn("_offered", F.lit(False)).unionByName(
                candidates_df
            ),
            "_offered",
        )
        updates_df = materialize(best_df.where("_offered").drop("_offered"))
        if updates_df.isEmpty():
            release(edges_df)
            return distances_df
        all_updates_df = all_updates_df.unionByName(updates_df)
        distances_df = _select_min_distances(all_updates_df)
        edges_df = _materialize_iteration(edges_df, _add_shortcut_edges(edges_df))


def reachable(edges_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Return the distinct (`group`, `node`) pairs reachable over the edges (`src`, `dst`), including the seeds."""
    edges_df = materialize(
        edges_df.where("src != dst")
        .select("src", "dst", F.lit(0).alias("hops"))
        .distinct()
    )
    visited_df = materialize(seeds_df.select("group", "node").distinct())
    while True:
        neighbours_df = lookup(
            visited_df.toDF("group", "src"), edges_df, "src", "inner"
        ).select("group", F.col("dst").alias("node"))
        frontier_df = materialize(
            neighbours_df.distinct().join(visited_df, ["group", "node"], "left_anti")
        )
        if frontier_df.isEmpty():
            release(edges_df)
            return visited_df
        visited_df = visited_df.unionByName(frontier_df)
        edges_df = _materialize_iteration(edges_df, _add_shortcut_edges(edges_df))


def _select_min_distances(distances_df: DataFrame, *tiebreakers: str) -> DataFrame:
    min_distance = F.min(F.struct("hops", "source", *tiebreakers)).alias("_best")
    return distances_df.groupBy("node").agg(min_distance).select("node", "_best.*")


def _add_shortcut_edges(edges_df: DataFrame) -> DataFrame:
    """Build the next iteration's edges, assuming all visited nodes have been expanded one hop along `edges_df`.

    Each outgoing edge of a non-hub node is replaced by the two-edge paths that end with it. A hub is a node with
    more such paths than edges. This doubles the step size on chains and trees while avoiding fan-out at hubs.
    """
    endpoints_df = edges_df.select(
        F.stack(F.lit(2), "dst", F.lit(True), "src", F.lit(False)).alias(
            "src", "arrives"
        )
    )
    in_degree = F.count_if("arrives").cast("double")
    out_degree = F.count_if(~F.col("arrives"))
    hubs_df = (
        endpoints_df.groupBy("src")
        .agg((in_degree * out_degree > in_degree + out_degree).alias("_hub"))
        .where("_hub")
    )
    first_hop_df = edges_df.select(
        "src", F.col("dst").alias("_via"), F.col("hops").alias("_first")
    )
    second_hop_df = lookup(edges_df, hubs_df, "src", "left_anti").withColumnRenamed(
        "src", "_via"
    )
    shortcuts_df = (
        lookup(first_hop_df, second_hop_df, "_via", "inner")
        .where("src != dst")
        .withColumn("hops", F.expr("_first + hops"))
    )
    next_edges_df = shortcuts_df.select("src", "dst", "hops").unionByName(
        lookup(edges_df, hubs_df, "src", "left_semi")
    )
    return next_edges_df.groupBy("src", "dst").agg(F.min("hops").alias("hops"))


def _relax_edges_in_batches(edges_df: DataFrame, distances_df: DataFrame) -> DataFrame:
    """Return candidate distances by relaxing each Arrow batch of the sorted edges independently until it converges."""

    def relax_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(
                [batch["_from"], batch["_to"]]
            ).dictionary_encode()
            num_edges = batch.num_rows
            src, dst = endpoints.indices.to_numpy().reshape(2, num_edges)
            # Pack (distance, source rank) into one integer that preserves the pair's sort order.
            source_order = pc.sort_indices(batch["source"]).to_numpy()
            packed_dist = batch["_base"].fill_null(
                0
            ).to_numpy() * num_edges + np.argsort(source_order)
            weights = batch["hops"].to_numpy().astype(np.int64) * num_edges
            infinity = np.iinfo(np.int64).max
            dist = np.full(len(endpoints.dictionary), infinity)
            active_edges = np.flatnonzero(batch["_base"].is_valid())
            np.minimum.at(dist, src[active_edges], packed_dist[active_edges])
            initial_dist = dist.copy()
            while len(active_edges):
                previous_dist = dist.copy()
                np.minimum.at(
                    dist,
                    dst[active_edges],
                    previous_dist[src[active_edges]] + weights[active_edges],
                )
                active_edges = np.flatnonzero((dist < previous_dist)[src])
            improved_idx = np.unique(dst, return_index=True)[1]
            improved_idx = improved_idx[(dist < initial_dist)[dst[improved_idx]]]
            hops, rank = np.divmod(dist[dst[improved_idx]], num_edges)
            yield pa.record_batch(
                {
                    "node": batch["dst"].take(improved_idx),
                    "hops": hops,
                    "source": batch["source"].take(source_order[rank]),
                }
            )

    joined_df = lookup(
        edges_df,
        distances_df.select(
            F.col("node").alias("src"), F.col("hops").alias("_base"), "source"
        ),
        "src",
    )
    endpoint_cols = {
        "_from": F.to_json(F.array("src")),
        "_to": F.to_json(F.array("dst")),
    }
    sorted_df = (
        joined_df.repartitionByRange("src", "dst")
        .sortWithinPartitions("src")
        .withColumns(endpoint_cols)
    )
    return sorted_df.mapInArrow(
        relax_edges, distances_df.select("node", "hops", "source").schema.toNullable()
    )


def nearest_sources(edges_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return the minimum `hops` from any of the distinct sources (`node`) to every reachable node.

    `edges_df` has `src`, `dst` and `near`, a locality hint that is similar along a chain. `source` is the smallest
    source at that distance. Nodes with in-degree 1, which make up the long chains, are first contracted into their
    upstream source or junction (in-degree above 1), so the shortest path search only visits the junctions.
    """
    in_edges_df = (
        edges_df.where("src != dst")
        .groupBy("dst", "src")
        .agg(F.min("near").alias("near"))
    )
    in_edges_df = lookup(
        in_edges_df, sources_df.select(F.col("node").alias("dst")), "dst", "left_anti"
    )
    single_parent_flags_df = in_edges_df.groupBy("dst").agg(
        (F.count("*") == 1).alias("_only_way")
    )
    in_edges_df = materialize(
        lookup(in_edges_df, single_parent_flags_df, "dst", "inner")
    )

    chain_edges_df = in_edges_df.where("_only_way").select("dst", "src", "near")
    chains_df = follow_chains(
        chain_edges_df, F.col("dst"), F.col("src"), label=F.col("src"), near=["near"]
    )
    chains_df = materialize(
        chains_df.select(
            F.col("dst").alias("node"), F.col("root").alias("_anchor"), "length"
        )
    )

    junction_edges_df = lookup(
        in_edges_df.where("NOT _only_way"),
        chains_df.withColumnRenamed("node", "src"),
        "src",
    ).select(
        F.coalesce("_anchor", "src").alias("src"),
        "dst",
        (F.coalesce("length", F.lit(0)) + 1).alias("hops"),
    )
    seeds_df = sources_df.select(
        "node", F.lit(0).cast("bigint").alias("hops"), F.col("node").alias("source")
    )
    anchors_df = seeds_df.unionByName(
        shortest_paths(junction_edges_df, seeds_df).where("hops > 0")
    )
    downstream_df = lookup(
        chains_df, anchors_df.withColumnRenamed("node", "_anchor"), "_anchor", "inner"
    )
    return anchors_df.unionByName(
        downstream_df.select(
            "node", (F.col("hops") + F.col("length")).alias("hops"), "source"
        )
    )


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each distinct `node` with its `component`, the smallest node connected to it by the undirected edges.

    In each iteration, every component attaches to its smallest neighbour, if that is smaller than itself, and the
    resulting trees are contracted. The number of components with edges at least halves every two iterations.
    """
    labels_df = nodes_df.withColumn("component", F.col("node"))
    materialized_df = None
    while True:
        oriented_df = edges_df.select(
            F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
        )
        edges_df = materialized_df = _materialize_iteration(
            materialized_df, oriented_df.where("src != dst").distinct()
        )
        if edges_df.isEmpty():
            return labels_df
        parents_df = edges_df.groupBy("src").agg(F.min("dst").alias("dst"))
        roots_df = follow_chains(
            parents_df, F.col("src"), F.col("dst"), label=F.col("dst"), near=["src"]
        )
        roots_df = materialize(roots_df.select("src", "root"))
        labels_df = _relabel(labels_df, "component", roots_df)
        edges_df = _relabel(_relabel(edges_df, "src", roots_df), "dst", roots_df)


def _relabel(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    joined_df = lookup(df, roots_df.withColumnRenamed("src", column), column)
    return joined_df.withColumn(column, F.coalesce("root", column)).drop("root")
