"""Near-duplicate detection based on the weighted Jaccard similarity of word-shingle bags (multisets).

Exact duplicates are collapsed first. Each text gets a BagMinHash signature, and texts that match on a band share an
LSH bucket. Bucket members are verified only against the bucket's leader, its most central member, which resolves a
cluster of near duplicates with one comparison per member. If a bucket still spans several components, a prefix
filter prunes members that share too few shingles with another component, and `bucket_search` searches the whole
bucket for the rest. No match within a bucket is missed, regardless of its size, and bags are joined only to pairs
with similar sketches.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.bag_minhash import compute_signatures
from holdfast.llm.bucket_search import find_candidate_pairs
from holdfast.llm.chunks import (
    map_chunks,
    to_list_array,
    concat_ranges,
    find_runs,
    splitmix64,
    shingle_hashes,
)
from holdfast.llm.frames import (
    MAX_ID,
    digest,
    restore_columns,
    id_or_max,
    row_hash,
    set_aside,
    text_or_empty,
)
from holdfast.operators.graphs import connected_components
from holdfast.operators.joins import lookup
from holdfast.session import materialize, materialize_and_clean_up

_SIGNATURE_CHUNK_BYTES = 1 << 18
_HASH_FILTER_SIZE = 1 << 21
# Tolerance so that floating-point rounding does not drop pairs exactly at the threshold.
_EPSILON = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingles of `words` words, weighted by occurrence count,
    is at least `threshold`. A pair with similarity s shares no bucket with probability
    (1 - s ** band_size) ** bands: by default 6 in 100,000 at 0.8, and 3 in 10 million at 0.85. Buckets are searched
    in tiles of about `block` by `block` texts, which controls task size and does not affect the result.
    """

    threshold: float = 0.8
    words: int = 5
    bands: int = 32
    band_size: int = 6
    block: int = 1024

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.words, self.bands, self.band_size, self.block) < 1
        ):
            raise ValueError(
                f"the threshold must lie in (0, 1] and the sizes must be positive: {self}"
            )

    @property
    def share(self) -> float:
        """Minimum overlap of two matching bags, as a fraction of the sum of their sizes."""
        return self.threshold / (1 + self.threshold)


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Cluster near duplicates transitively, adding each cluster's `class_id` (minimum `key`) and `class_size`.

    Words are split on ASCII whitespace and compared without normalization. A text shorter than a shingle counts as
    one shingle, so all null, empty and blank texts form one cluster. Identical rows are counted like any other
    duplicates. A cluster whose keys are all null has a null ID. Empty input produces empty output, and input columns
    are preserved unless an output column has the same name.
    """
    rows = _add_node_ids(docs, text, key)
    clusters = _cluster_texts(rows, similarity).select(
        "node", F.nullif("keeper.id", F.lit(MAX_ID)).alias("class_id"), "class_size"
    )
    return restore_columns(
        lookup(rows, clusters, "node"), docs, "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` cluster: the one with the smallest `key`, nulls last.

    Ties are broken by row hash.
    """
    rows = _add_node_ids(docs, text, key)
    representatives = (
        _cluster_texts(rows, similarity).where("node = keeper.node").select("keeper.*")
    )
    row_number = F.row_number().over(Window.partitionBy("id", "node").orderBy("tie"))
    deduplicated = (
        rows.withColumn("tie", row_hash(rows))
        .withColumn("place", row_number)
        .where("place = 1")
    )
    return restore_columns(
        deduplicated.join(representatives, ["id", "node"], "left_semi"), docs
    )


def _add_node_ids(docs: DataFrame, text: str, key: str) -> DataFrame:
    return set_aside(docs, id=id_or_max(key), content=text_or_empty(text)).withColumn(
        "node", digest("content")
    )


def _cluster_texts(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's `node`, cluster representative `keeper` (`id`, `node`) and `class_size`."""
    buckets = map_chunks(
        partial(_compute_bucket_keys, similarity),
        "array<bigint>",
        "content",
        limit=_SIGNATURE_CHUNK_BYTES,
    )
    by_node = rows.select("node", "id", buckets.alias("buckets")).groupBy("node")
    aggregations = (
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )
    texts = materialize(by_node.agg(*aggregations))
    clusters = materialize_and_clean_up(_cluster_candidates, rows, texts, similarity)
    singleton_defaults = {
        "keeper": F.coalesce("keeper", F.struct("id", "node")),
        "class_size": F.coalesce("class_size", "copies"),
    }
    return texts.join(clusters, "node", "left").withColumns(singleton_defaults)


def _cluster_candidates(
    rows: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `keeper` and `class_size` of every `node` that shares a bucket with another node."""
    members = materialize(_find_shared_buckets(texts))
    candidates = members.where("is_first").select("node")
    bags = materialize(_build_candidate_bags(rows, candidates, similarity.words))
    followers = materialize(_assign_bucket_leaders(members))
    edges = _verified(
        followers.select(F.col("node").alias("src"), F.col("leader").alias("dst")),
        bags,
        similarity,
    )
    components = _merge_follower_groups(
        followers,
        materialize(connected_components(candidates, edges)),
        bags,
        similarity,
    )
    aggregations = F.min(F.struct("id", "node")).alias("keeper"), F.sum("copies").alias(
        "class_size"
    )
    return lookup(
        components,
        texts.join(components, "node").groupBy("component").agg(*aggregations),
        "component",
        "inner",
    )


def _find_shared_buckets(texts: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node. `centrality` is the total size of those a node is in."""
    members = texts.select("node", F.explode("buckets").alias("bucket"))
    node_window = Window.partitionBy("node")
    shared = lookup(
        members, members.groupBy("bucket").count().where("count > 1"), "bucket", "inner"
    )
    is_first = F.row_number().over(node_window.orderBy("bucket")) == 1
    return shared.withColumns(
        {"centrality": F.sum("count").over(node_window), "is_first": is_first}
    ).drop("count")


def _build_candidate_bags(
    rows: DataFrame, candidates: DataFrame, words: int
) -> DataFrame:
    """Build each candidate's shingle `bag`. A fixed-size hash filter prunes non-candidates before the shuffle."""
    hash_slot = F.pmod(F.hash("node"), F.lit(_HASH_FILTER_SIZE)).alias("mesh")
    hash_filter = F.broadcast(candidates.select(hash_slot).distinct())
    prefiltered = rows.select("node", "content", hash_slot).join(
        hash_filter, "mesh", "left_semi"
    )
    contents = lookup(prefiltered, candidates, "node", "left_semi").dropDuplicates(
        ["node"]
    )
    return contents.select(
        "node",
        map_chunks(
            partial(_build_shingle_bags, words), "array<bigint>", "content"
        ).alias("bag"),
    )


def _assign_bucket_leaders(members: DataFrame) -> DataFrame:
    """Pair each bucket's `leader` (its most central node, likely the original) with the other members."""
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("leader")
    )
    return lookup(members.select("bucket", "node"), leaders, "bucket", "inner").where(
        "node != leader"
    )


def _verified(
    pairs: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct (`src`, `dst`) pairs whose exact similarity meets the threshold."""
    joined = lookup(pairs.distinct(), bags.toDF("src", "src_bag"), "src", "inner")
    joined = lookup(joined, bags.toDF("dst", "dst_bag"), "dst", "inner")
    min_overlap = similarity.share * (F.size("src_bag") + F.size("dst_bag")) - _EPSILON
    return joined.where(
        F.size(F.array_intersect("src_bag", "dst_bag")) >= min_overlap
    ).select(*pairs.columns)


def _merge_follower_groups(
    followers: DataFrame,
    components: DataFrame,
    bags: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Merge `components` using matches between a bucket's followers that the leader comparisons left unconnected."""
    labeled = followers.join(components, "node")
    mixed_buckets = (
        labeled.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .where("mixed")
    )
    unresolved = lookup(labeled, mixed_buckets, "bucket", "left_semi").groupBy(
        "node", "component"
    )
    unresolved = materialize(
        unresolved.agg(F.collect_list("bucket").alias("buckets")).join(bags, "node")
    )
    candidates = unresolved.join(
        _apply_prefix_filter(_select_prefix_shingles(unresolved, similarity)),
        "node",
        "left_semi",
    )
    pairs = materialize(
        find_candidate_pairs(candidates, similarity.threshold, similarity.block)
    )
    edges = _verified(pairs, unresolved.select("node", "bag"), similarity).select(
        "src_group", "dst_group"
    )
    merged = connected_components(
        components.toDF("member", "node"), edges.toDF("src", "dst")
    )
    return materialize(merged.select(F.col("member").alias("node"), "component"))


def _select_prefix_shingles(bags: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Select each bag's prefix: the shingles that could be the rarest one it shares with a matching bag.

    Sharing no rarer shingle bounds the overlap of the two bags, which limits the size of the other bag to
    `reach`. A text with enough unique content yields no rows, however common its other passages are.
    """
    shingles = bags.select("node", F.explode("bag").alias("shingle"))
    shared_counts = shingles.groupBy("shingle").count().where("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    ranked = lookup(shingles, shared_counts, "shingle", "inner").withColumn(
        "overlap", F.row_number().over(frequency_window)
    )
    with_size = ranked.join(
        bags.select("node", "component", F.size("bag").alias("size")), "node"
    )
    with_size_bound = with_size.withColumn(
        "reach", F.col("overlap") / similarity.share - F.col("size") + _EPSILON
    )
    prefixes = with_size_bound.where(
        F.col("reach") >= similarity.threshold * F.col("size")
    )
    return materialize(prefixes.select("shingle", "node", "component", "size", "reach"))


def _apply_prefix_filter(entries: DataFrame) -> DataFrame:
    """Return the nodes that share a prefix shingle with another component and with a bag of compatible size."""
    shingle_stats = entries.groupBy("shingle").agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        (F.min(F.xxhash64("component")) != F.max(F.xxhash64("component"))).alias(
            "mixed"
        ),
    )
    matched = lookup(
        entries,
        shingle_stats.where("mixed AND least_size <= most_reach"),
        "shingle",
        "inner",
    )
    return (
        matched.where("least_size <= reach AND size <= most_reach")
        .select("node")
        .distinct()
    )


def _count_shingles(
    words: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and occurrence count of each text's distinct shingles."""
    row_indices, hashes = shingle_hashes(texts, words)
    order = np.argsort(hashes)
    hashes = hashes[
        order[
            np.argsort(
                row_indices[order].astype(np.min_scalar_type(len(texts))), kind="stable"
            )
        ]
    ]
    run_starts, counts = find_runs(row_indices, hashes)
    return row_indices[run_starts], hashes[run_starts], counts


def _compute_bucket_keys(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    num_rows, bands = len(texts), similarity.bands
    signatures = compute_signatures(
        *_count_shingles(similarity.words, texts),
        num_rows,
        bands * similarity.band_size,
    )
    keys = splitmix64(np.arange(bands, dtype=np.uint64))
    for band_values in np.split(signatures, similarity.band_size, axis=1):
        keys = splitmix64(keys + band_values)
    return to_list_array(
        np.repeat(np.arange(num_rows), bands), keys.ravel().view(np.int64), num_rows
    )


def _build_shingle_bags(words: int, texts: pa.Array) -> pa.Array:
    """Encode each occurrence of a shingle as a distinct value, so bag overlap reduces to set intersection."""
    row_indices, hashes, counts = _count_shingles(words, texts)
    return to_list_array(
        np.repeat(row_indices, counts),
        concat_ranges(hashes.view(np.int64), counts),
        len(texts),
    )
