"""Batch token sequences by length, using bucket boundaries that minimize padding."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.chunks import sizes_to_offsets
from holdfast.llm.frames import (
    add_cell_offsets,
    typed_literal,
    restore_columns,
    number_rows,
    row_hash,
    set_aside,
)
from holdfast.session import materialize

# Buckets are salted for row numbering to avoid skew, since one bucket may hold most of the sequences.
NUM_SALTS = 4096
MAX_BUCKETS = 256


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to `buckets` boundaries that minimize total padding when each sequence is padded up to the next one.

    `histogram` maps each length to its sequence count. The dynamic program adds one bucket at a time. The optimal
    start of the last bucket is non-decreasing in its end, so each level is solved by divide and conquer.
    """
    lengths = sorted(histogram)
    prefix_counts = sizes_to_offsets([histogram[length] for length in lengths])
    min_costs = prefix_counts * np.array([0, *lengths])
    splits_by_level = [np.zeros(len(prefix_counts), int)]
    for _ in range(min(buckets, len(lengths)) - 1):
        prev_costs = min_costs
        min_costs = np.zeros_like(min_costs)
        splits = np.zeros_like(splits_by_level[0])
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            first_end, last_end, low, high = stack.pop()
            if first_end <= last_end:
                end = (first_end + last_end) // 2
                candidates = slice(low, min(high + 1, end))
                costs = (
                    prev_costs[candidates]
                    + (prefix_counts[end] - prefix_counts[candidates])
                    * lengths[end - 1]
                )
                splits[end], min_costs[end] = low + costs.argmin(), costs.min()
                stack += [
                    (first_end, end - 1, low, splits[end]),
                    (end + 1, last_end, splits[end], high),
                ]
        splits_by_level.append(splits)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = splits_by_level.pop()[end]
    return boundaries[::-1]


def pack_sequences(
    sequences: DataFrame,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
    length: str = "n_tokens",
) -> DataFrame:
    """Add each sequence's `padded_length`, `batch` (consecutive from 0) and `place` (index within the batch).

    Each batch holds as many padded sequences from one bucket as fit in `token_budget`; only a bucket's last batch
    may be partial. Sequences are shuffled deterministically by a hash of the row and `seed`, and duplicate rows are
    distributed like distinct rows. A length that is null or below 1 is treated as 1; a length above the budget raises
    ValueError. Only the histogram, with one entry per length up to the budget, is collected to the driver. Empty input
    produces empty output, and input columns are preserved unless an output column has the same name.
    """
    if not 1 <= buckets <= MAX_BUCKETS:
        raise ValueError(
            f"there must be from 1 to {MAX_BUCKETS} buckets, not {buckets}"
        )
    rows = set_aside(
        sequences, length=F.greatest(F.col(length).cast("bigint"), F.lit(1))
    )
    row_id_cols = {
        "file": F.col("_metadata.file_name"),
        "row": F.col("_metadata.row_index"),
    }
    full_rows = materialize(rows.withColumn("draw", row_hash(rows, seed))).withColumns(
        row_id_cols
    )
    rows = materialize(
        _salt_duplicate_rows(full_rows.select(*row_id_cols, "length", "draw"))
    )
    histogram = dict(
        rows.groupBy(F.least("length", F.lit(token_budget + 1))).count().collect()
    )
    if max(histogram, default=0) > token_budget:
        raise ValueError(
            f"a sequence is longer than the budget of {token_budget} tokens"
        )

    bucket_specs, num_batches, prev_boundary = [], 0, 0
    for boundary in find_optimal_boundaries(histogram, buckets):
        num_sequences = sum(
            count
            for size, count in histogram.items()
            if prev_boundary < size <= boundary
        )
        bucket_specs.append(
            {
                "padded_length": boundary,
                "capacity": token_budget // boundary,
                "first_batch": num_batches,
            }
        )
        num_batches, prev_boundary = (
            num_batches - -num_sequences // (token_budget // boundary),
            boundary,
        )
    specs_array = typed_literal(
        bucket_specs,
        "array<struct<padded_length: int, capacity: int, first_batch: bigint>>",
    )
    bucket = F.get(
        F.filter(specs_array, lambda spec: spec.padded_length >= F.col("length")), 0
    )
    rows = rows.withColumns(
        {"bucket": bucket, "salt": F.pmod("draw", F.lit(NUM_SALTS))}
    ).select("*", "bucket.*")

    partition_cols = ["padded_length", "salt"]
    offsets = add_cell_offsets(
        rows.groupBy(*partition_cols).count(), "padded_length", ["salt"]
    )
    numbered = number_rows(
        rows, F.broadcast(materialize(offsets)), partition_cols, "draw"
    )
    batch_cols = {
        "batch": F.expr("first_batch + position DIV capacity"),
        "place": F.expr("int(position % capacity)"),
    }
    assignments = numbered.withColumns(batch_cols).select(
        *row_id_cols, "padded_length", *batch_cols
    )
    return restore_columns(
        full_rows.join(assignments, list(row_id_cols)),
        sequences,
        "padded_length",
        *batch_cols,
    )


def _salt_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Salt each row's `draw` hash with its index among its duplicates. Their order does not affect the result."""
    partition_cols = ["draw", "file"]
    numbered = number_rows(
        rows,
        add_cell_offsets(rows.groupBy(*partition_cols).count(), "draw", ["file"]),
        partition_cols,
        "row",
    )
    return numbered.withColumn("draw", F.xxhash64("draw", "position")).drop("position")
