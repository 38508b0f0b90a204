"""Mix sources to target weights using systematic sampling.

A source's documents are assigned consecutive intervals, each as long as the document's expected number of copies.
All intervals are shifted by one random offset, and a document is sampled once for every integer in its interval.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.frames import (
    add_cell_offsets,
    typed_literal,
    restore_columns,
    number_rows,
    row_hash,
    set_aside,
    word_count,
)
from holdfast.session import materialize

# Salt buckets per (source, size), to avoid skew when numbering many documents of the same size.
NUM_SALTS = 256


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name. Unlisted and null sources get `default`."""
    return F.coalesce(
        typed_literal(dict(weights), "map<string, double>")[F.col("source")],
        F.lit(default),
    )


def cycling_weights(*weights: float) -> Column:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(
        typed_literal(list(weights), "array<double>"), source_index % len(weights)
    )


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating a `share` of the total word count across sources in proportion to `weights`.

    `weights` is an expression evaluated on a table with one row per `source`; null or negative weights count as 0.
    Each target is capped at `max_copies` times the source's size, and the excess is redistributed to the other
    sources by weight. The same `seed` produces the same mix.
    """

    weights: Column
    share: float = 1.0
    max_copies: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_copies < 1:
            raise ValueError(
                "the share must not be negative, and at least one copy must be allowed"
            )


def plan_mix(
    docs: DataFrame, config: MixConfig, text: str = "text", source: str = "source"
) -> DataFrame:
    """Add each document's `size` in words, its source's `source_size` and `target`, and the `copies` to sample.

    Each source is sampled in order of document size, so its sampled word count differs from the target by less than
    its longest document. Null text has zero words, and null sources form their own group. Duplicate rows are separate
    documents, and a row hash breaks ties in size. Empty input yields empty output, and input columns are preserved
    unless an output column has the same name.
    """
    return restore_columns(
        _build_mix_plan(docs, config, text, source),
        docs,
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix(
    docs: DataFrame, config: MixConfig, text: str = "text", source: str = "source"
) -> DataFrame:
    """Return each row of `docs` unchanged, repeated by the number of `copies` that `plan_mix` assigns to it."""
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return restore_columns(
        _build_mix_plan(docs, config, text, source).withColumn("copy", exploded_copies),
        docs,
    )


def _build_mix_plan(
    docs: DataFrame, config: MixConfig, text: str, source: str
) -> DataFrame:
    # Wrap the source in a struct to make it a null-safe join key.
    df = set_aside(
        docs,
        group=F.struct(F.col(source).cast("string").alias("source")),
        size=word_count(text),
    )
    df = df.withColumn("draw", row_hash(df, config.seed)).withColumn(
        "salt", F.pmod("draw", F.lit(NUM_SALTS))
    )
    cell_keys = ["group", "size", "salt"]
    cell_counts = materialize(df.groupBy(*cell_keys).count())
    source_sizes = cell_counts.groupBy("group").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    targets = materialize(_allocate_targets(source_sizes, config))
    offsets = materialize(
        add_cell_offsets(cell_counts, "group", cell_keys[1:]).join(targets, "group")
    )

    # Expected copies are constant within a source, so the prefix sum is a product and accumulates no rounding error.
    expected_copies = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(config.max_copies),
    )
    random_offset = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "group"), 11) / 2**53
    )
    start_floor, end_floor = (
        F.floor(random_offset + expected_copies % 1 * (F.col("position") + step))
        for step in (0, 1)
    )
    copies = F.floor(expected_copies) + (end_floor > start_floor).cast("bigint")
    return number_rows(df, offsets, cell_keys, "draw").withColumn("copies", copies)


def _allocate_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate each source's `target` by water-filling: a common level of words per unit weight, up to each cap.

    Sources saturate in order of cap / weight. Treating any prefix of that order as saturated gives a lower bound on
    the true level, and the correct prefix gives it exactly. The unpartitioned windows hold only one row per source.
    """
    weighted_sources = source_sizes.select("*", "group.source").withColumn(
        "weight", F.greatest(config.weights, F.lit(0.0))
    )
    cap = F.col("source_size") * config.max_copies
    saturation_order = Window.orderBy(
        F.try_divide(cap, "weight").asc_nulls_last(), "group"
    )
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = config.share * F.sum("source_size").over(
        full_window
    ) - F.coalesce(F.sum(cap).over(preceding_window), F.lit(0))
    remaining_weight = F.sum("weight").over(full_window) - F.coalesce(
        F.sum("weight").over(preceding_window), F.lit(0)
    )
    levels = weighted_sources.withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    )
    level = F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    return levels.select(
        "group",
        "source_size",
        F.least(cap.cast("double"), level * F.col("weight")).alias("target"),
    )
