"""Exact substring deduplication across a corpus, using distributed suffix sorting.

A *window* is the first `length` bytes of a suffix, and its *anchor* (minimizer) is the minimum hash of its 32-byte
substrings. Equal windows have equal anchors, so the suffix array can be partitioned into one bucket per anchor and
distributed across Spark tasks. Adjacent windows usually share an anchor and are shuffled together as a *run*.

1. Shuffle only the anchors. A run whose anchor occurs once cannot be a duplicate and is pruned.
2. Extract the remaining candidate ranges from the texts and deduplicate runs by their bytes, keeping the earliest.
3. Sort the suffixes in each bucket, or each partition of a large one, to find the first occurrence of every window.
4. Treat all other candidate windows as duplicates and remove their bytes from the text.

Hashes are used only to partition the work. Window equality is always determined by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.chunks import (
    BATCH_BYTES,
    CHUNK_BYTES,
    map_chunks,
    chunk_ranges,
    unflatten_bytes,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    to_struct_array,
    run_start_mask,
    find_runs,
    splitmix64,
    limit_arrow_batch_size,
)
from holdfast.llm.frames import restore_columns, id_or_max, set_aside, text_or_empty
from holdfast.llm.suffix_sort import SYMBOL_BYTES, rank_suffixes, pack_symbols
from holdfast.operators.joins import lookup
from holdfast.session import materialize, release

ANCHOR_BYTES = 32
_BLOCK_WINDOWS = 1 << 15
_DOC_KEY_COLUMNS = ["doc", "tie"]
_RUN_SCHEMA = "doc bigint, tie bigint, start int, windows int"

Batches = Iterator[pa.RecordBatch]


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    max_runs_per_bucket: int = 8192,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that also starts earlier in the corpus.

    Corpus order is by `key`, then by byte offset. Matches may overlap, never cross documents, and are evaluated
    against the original input. Adds `removed`, the maximal removed spans as half-open byte ranges, and `remainder`,
    the remaining bytes. A span boundary may fall inside a multi-byte character.

    Null texts are treated as empty, and texts shorter than `length` are unchanged. Null keys sort last. Rows with the
    same key and text count as one document and get the same result; different texts with the same key are ordered by
    hash. Buckets with more than `max_runs_per_bucket` distinct runs are split for sorting, which does not affect the
    result. Empty input produces empty output. Input columns are preserved unless an added column has the same name.
    """
    if length < ANCHOR_BYTES:
        raise ValueError(
            f"repeats must be at least {ANCHOR_BYTES} bytes long, not {length}"
        )
    limit_arrow_batch_size(docs.sparkSession)
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    keyed_df = set_aside(
        docs, doc=id_or_max(key), tie=F.xxhash64(content), content=content
    )
    texts = keyed_df.select(*_DOC_KEY_COLUMNS, "content")

    candidates_df = materialize(_find_candidate_ranges(texts, length))
    runs = _deduplicate_runs(
        lookup(texts, candidates_df, _DOC_KEY_COLUMNS, "inner"), length
    )
    first_occurrences_df = _find_first_occurrences(runs, length, max_runs_per_bucket)
    first_occurrences_df = first_occurrences_df.groupBy(*_DOC_KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "windows")).alias("firsts")
    )
    ranges_df = materialize(
        candidates_df.join(first_occurrences_df, _DOC_KEY_COLUMNS, "left")
    )
    release(candidates_df)
    release(runs)

    schema = "removed array<struct<start: bigint, end: bigint>>, remainder binary"
    result = map_chunks(
        partial(_remove_repeats_batch, length), schema, "content", "suspects", "firsts"
    )
    deduplicated_df = (
        lookup(keyed_df, ranges_df, _DOC_KEY_COLUMNS)
        .withColumn("result", result)
        .select("*", "result.*")
    )
    return restore_columns(deduplicated_df, docs, "removed", "remainder")


def drop_repeats(
    docs: DataFrame, length: int = 100, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Return `docs` with the spans found by `remove_repeats` removed from each text, keeping all rows and columns.

    Characters only partially covered by a span are preserved, so the result is valid UTF-8 for downstream steps.
    Null texts stay null, and fully duplicated texts become empty.
    """
    keyed_df = set_aside(docs, id=F.col(key), content=F.make_valid_utf8(text))
    deduplicated_text = map_chunks(
        _remove_spans, "string", text_or_empty("content"), "removed"
    )
    deduplicated_df = remove_repeats(
        keyed_df, length, text="content", key="id"
    ).withColumn("shortened", deduplicated_text)
    text_index = [name.lower() for name in docs.columns].index(text.lower())
    return restore_columns(
        deduplicated_df.withColumn(
            keyed_df.columns[text_index],
            F.when(F.isnotnull("content"), F.col("shortened")),
        ),
        docs,
    )


def _find_candidate_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Return the ranges of windows whose anchor occurs more than once, for each document that has any.

    An anchor that recurs within a task is already known to be a duplicate, so only its first run there is counted
    globally. The other runs are merged and salted so that a very common passage does not skew a single task.
    """
    # Sort so that a task retried after executor loss selects the same runs to count.
    texts = texts.sortWithinPartitions(*_DOC_KEY_COLUMNS)
    runs = texts.mapInArrow(
        partial(_list_anchors, length),
        f"{_RUN_SCHEMA}, anchor bigint, recurs boolean, counted boolean",
    )
    salt = F.when(~F.col("counted"), F.xxhash64(*_DOC_KEY_COLUMNS, "start"))
    has_shared_anchor = F.count("*").over(Window.partitionBy("anchor", salt)) > 1
    candidates_df = runs.withColumn("met", has_shared_anchor).where("recurs OR met")
    return candidates_df.groupBy(*_DOC_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "windows")).alias("suspects")
    )


def _deduplicate_runs(texts: DataFrame, length: int) -> DataFrame:
    """Deduplicate candidate runs by their bytes, keeping the earliest occurrence.

    The candidate ranges are materialized first so that the shuffle files for texts and runs are never on disk together.
    """
    ranges_df = materialize(
        texts.mapInArrow(
            partial(_extract_candidate_ranges, length), f"{_RUN_SCHEMA}, content binary"
        )
    )
    runs = ranges_df.mapInArrow(
        partial(_split_into_runs, length), f"{_RUN_SCHEMA}, anchor bigint, bytes binary"
    )
    earliest_df = runs.groupBy("anchor", "bytes").agg(
        F.min(F.struct(*_DOC_KEY_COLUMNS, "start", "windows")).alias("place")
    )
    distinct_df = materialize(earliest_df.select("place.*", "anchor", "bytes"))
    release(ranges_df)
    return distinct_df


def _find_first_occurrences(
    runs: DataFrame, length: int, max_runs_per_bucket: int
) -> DataFrame:
    """Return the ranges of windows in the distinct `runs` that have no earlier occurrence.

    A short line that appears in many documents with different context skews its bucket. Each bucket is therefore
    split into partitions according to its size (usually just one), and all partitions are sorted the same way.
    """
    partition_counts_df = runs.groupBy("anchor").agg(
        F.ceil(F.count("*") / max_runs_per_bucket).alias("parts")
    )
    runs_with_counts_df = lookup(
        runs, materialize(partition_counts_df.where("parts > 1")), "anchor"
    ).fillna(1, ["parts"])
    segments_df = runs_with_counts_df.mapInArrow(
        partial(_split_runs_by_partition, length),
        f"{_RUN_SCHEMA}, bucket bigint, bytes binary",
    )
    bucketed_df = segments_df.repartition("bucket").sortWithinPartitions(
        "bucket", *_DOC_KEY_COLUMNS, "start"
    )
    return bucketed_df.mapInArrow(partial(_sort_buckets, length), _RUN_SCHEMA)


def _list_anchors(length: int, batches: Batches) -> Batches:
    for texts in _chunk_batches(batches, BATCH_BYTES):
        if blocks := list(_runs_by_block(*flatten_bytes(texts["content"]), length)):
            row, start, windows, anchor = map(np.concatenate, zip(*blocks))
            _, first_indices, inverse, counts = np.unique(
                anchor, return_index=True, return_inverse=True, return_counts=True
            )
            is_counted = first_indices[inverse] == np.arange(len(anchor))
            output_indices = np.flatnonzero(
                is_counted | run_start_mask(row, is_counted)
            )
            extra_columns = {
                "anchor": anchor[output_indices],
                "recurs": counts[inverse[output_indices]] > 1,
                "counted": is_counted[output_indices],
            }
            yield _build_run_batch(
                texts,
                row[output_indices],
                start[output_indices],
                np.add.reduceat(windows, output_indices),
                **extra_columns,
            )


def _runs_by_block(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    return (
        _runs_in_block(data, offsets, block_start, length)
        for block_start in range(0, len(data) - length + 1, _BLOCK_WINDOWS)
    )


def _runs_in_block(
    data: np.ndarray, offsets: np.ndarray, block_start: int, length: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start offset, window count and anchor of each run in the block of windows at `block_start`."""
    hashes = splitmix64(
        pack_symbols(data[block_start : block_start + _BLOCK_WINDOWS + length - 1])
    )
    for width, multiplier in ((8, 0x9E3779B97F4A7C15), (16, 0xC2B2AE3D27D4EB4F)):
        hashes = hashes[:-width] * np.uint64(multiplier) + hashes[width:]

    # Pack each position into the low bits so that the sliding minimum also gives the argmin (leftmost on ties).
    position_mask = np.uint64(2 ** (_BLOCK_WINDOWS + length).bit_length() - 1)
    min_hashes = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    hashes_per_window = length - ANCHOR_BYTES + 1
    while width < hashes_per_window:
        step = min(width, hashes_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    # Every window contains its anchor, so clip each run to the text in which the anchor starts.
    run_starts, run_lengths = find_runs(min_hashes)
    anchor_positions = (min_hashes[run_starts] & position_mask).astype(np.int64)
    row = np.searchsorted(offsets, block_start + anchor_positions, side="right") - 1
    start = np.maximum(block_start + run_starts, offsets[row])
    windows = (
        np.minimum(
            block_start + run_starts + run_lengths, offsets[row + 1] - length + 1
        )
        - start
    )
    in_bounds = windows > 0
    return (
        row[in_bounds],
        (start - offsets[row])[in_bounds],
        windows[in_bounds],
        hashes[anchor_positions[in_bounds]].view(np.int64),
    )


def _extract_candidate_ranges(length: int, batches: Batches) -> Batches:
    for texts in _chunk_batches(batches):
        data, offsets = flatten_bytes(texts["content"])
        row, start, end = _window_mask_to_ranges(
            _ranges_to_window_mask(texts["suspects"], offsets), offsets
        )
        content = _pieces(data, start, end - start + length - 1)
        yield _build_run_batch(
            texts, row, start - offsets[row], end - start, content=content
        )


def _split_into_runs(length: int, batches: Batches) -> Batches:
    """Split candidate ranges into runs with their bytes, deduplicating within each block and keeping the earliest."""
    for chunk in _chunk_batches(batches):
        ranges = _sort_by_corpus_order(chunk)
        data, offsets = flatten_bytes(ranges["content"])
        for row, start, windows, anchor in _runs_by_block(data, offsets, length):
            run_bytes = _pieces(
                data, offsets[row] + start, windows + length - 1
            ).dictionary_encode()
            first_indices = np.unique(run_bytes.indices.to_numpy(), return_index=True)[
                1
            ]
            start += ranges["start"].to_numpy()[row]
            yield _build_run_batch(
                ranges,
                row[first_indices],
                start[first_indices],
                windows[first_indices],
                anchor=anchor[first_indices],
                bytes=run_bytes.dictionary,
            )


def _split_runs_by_partition(length: int, batches: Batches) -> Batches:
    """Split runs wherever the partition of their windows changes, and deduplicate the segments within each batch.

    A window's partition is a hash of all its bytes, so equal windows always land in the same partition.
    """
    symbol_offsets = np.minimum(
        np.arange(0, length, SYMBOL_BYTES), length - SYMBOL_BYTES
    )
    for batch in filter(len, batches):
        runs = _sort_by_corpus_order(batch)
        data, offsets = flatten_bytes(runs["bytes"])
        anchor, windows, partition_counts = (
            runs[name].to_numpy() for name in ("anchor", "windows", "parts")
        )
        run_ids = np.repeat(np.arange(len(runs)), windows)
        starts = concat_ranges(offsets[:-1], windows)
        partition_ids = np.zeros(len(run_ids), np.int64)
        if len(skewed_indices := np.flatnonzero(partition_counts[run_ids] > 1)):
            symbols, hashes = pack_symbols(data), np.uint64(0)
            for symbol_offset in symbol_offsets:
                hashes = splitmix64(
                    hashes + symbols[starts[skewed_indices] + symbol_offset]
                )
            partition_ids[skewed_indices] = (
                hashes.view(np.int64) % partition_counts[run_ids[skewed_indices]]
            )

        segment_starts, sizes = find_runs(run_ids, partition_ids)
        segment_bytes = _pieces(
            data, starts[segment_starts], sizes + length - 1
        ).dictionary_encode()
        first_indices = np.unique(segment_bytes.indices.to_numpy(), return_index=True)[
            1
        ]
        segment_starts, sizes, parent_runs = (
            segment_starts[first_indices],
            sizes[first_indices],
            run_ids[segment_starts[first_indices]],
        )
        start = (
            runs["start"].to_numpy()[parent_runs]
            + starts[segment_starts]
            - offsets[parent_runs]
        )
        yield _build_run_batch(
            runs,
            parent_runs,
            start,
            sizes,
            bucket=anchor[parent_runs] + partition_ids[segment_starts],
            bytes=segment_bytes.dictionary,
        )


def _sort_buckets(length: int, batches: Batches) -> Batches:
    """Find the first occurrence of each window. Input runs must be sorted by bucket, then in corpus order."""
    for runs in _rebatch_by_bucket(batches):
        data, offsets = flatten_bytes(runs["bytes"])
        bucket = runs["bucket"].to_numpy()
        windows = runs["windows"].to_numpy()
        run_ids = np.repeat(np.arange(len(runs)), windows)
        starts = concat_ranges(offsets[:-1], windows)

        # Windows in a run have their anchor at different offsets, so they are distinct and single-run buckets need no sort.
        _, sizes = find_runs(bucket)
        is_first = np.repeat(sizes == 1, sizes)[run_ids]
        candidate_indices = np.flatnonzero(~is_first)
        ranks = rank_suffixes(
            data, starts[candidate_indices], bucket[run_ids[candidate_indices]], length
        )
        first_index_by_rank = np.full(len(ranks), len(run_ids))
        np.minimum.at(first_index_by_rank, ranks, candidate_indices)
        is_first[candidate_indices] = first_index_by_rank[ranks] == candidate_indices

        segment_starts, sizes = find_runs(run_ids, is_first)
        segment_starts, sizes = (
            segment_starts[is_first[segment_starts]],
            sizes[is_first[segment_starts]],
        )
        run_ids = run_ids[segment_starts]
        yield _build_run_batch(
            runs,
            run_ids,
            runs["start"].to_numpy()[run_ids]
            + starts[segment_starts]
            - offsets[run_ids],
            sizes,
        )


def _rebatch_by_bucket(batches: Batches) -> Batches:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_bucket_start = pc.index(batch["bucket"], batch["bucket"][-1]).as_py()
        pending = [batch[last_bucket_start:]]
        if last_bucket_start:
            yield batch[:last_bucket_start]
    yield from pending


def _remove_repeats_batch(
    length: int, texts: pa.Array, suspects: pa.Array, firsts: pa.Array
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    row, start, end = _window_mask_to_ranges(
        _ranges_to_window_mask(suspects, offsets)
        & ~_ranges_to_window_mask(firsts, offsets),
        offsets,
    )
    end = end + length - 1
    is_span_start = run_start_mask(row) | (start > np.roll(end, 1))
    row = row[is_span_start]
    start = start[is_span_start]
    end = end[np.roll(is_span_start, -1)]
    removed_bytes = np.bincount(row, end - start, len(texts)).astype(np.int64)
    return to_struct_array(
        removed=to_list_array(
            row,
            to_struct_array(start=start - offsets[row], end=end - offsets[row]),
            len(texts),
        ),
        remainder=unflatten_bytes(
            data[~_coverage_mask(start, end, len(data))],
            offsets - sizes_to_offsets(removed_bytes),
        ),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    text_offsets = offsets[pc.list_parent_indices(spans).to_numpy()]
    flat_spans = spans.flatten()
    remove_mask = _coverage_mask(
        text_offsets + flat_spans.field("start").to_numpy(),
        text_offsets + flat_spans.field("end").to_numpy(),
        len(data),
    )
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    keep_mask = np.repeat(
        np.logical_or.reduceat(~remove_mask, char_starts),
        np.diff(char_starts, append=len(data)),
    )
    return unflatten_bytes(data[keep_mask], sizes_to_offsets(keep_mask)[offsets]).cast(
        pa.string()
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any span."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas, out=deltas)[:-1] > 0


def _ranges_to_window_mask(ranges: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Convert per-text lists of ranges to a boolean mask over windows. Null lists are treated as empty."""
    flat_ranges = ranges.flatten()
    start = (
        np.repeat(offsets[:-1], ranges.value_lengths().fill_null(0).to_numpy())
        + flat_ranges.field("start").to_numpy()
    )
    return _coverage_mask(
        start, start + flat_ranges.field("windows").to_numpy(), offsets[-1]
    )


def _window_mask_to_ranges(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of each contiguous range of windows selected by `mask`.

    Ranges never cross text boundaries because no window starts near the end of a text.
    """
    start, end = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    return np.searchsorted(offsets, start, side="right") - 1, start, end


def _pieces(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return unflatten_bytes(data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))


def _sort_by_corpus_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.sort_by([(name, "ascending") for name in (*_DOC_KEY_COLUMNS, "start")])


def _chunk_batches(batches: Batches, limit: int = CHUNK_BYTES) -> Batches:
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_ranges(batch["content"], limit=limit)
    )


def _build_run_batch(
    source_batch: pa.RecordBatch,
    row: np.ndarray,
    start: np.ndarray,
    windows: np.ndarray,
    **extra_columns,
) -> pa.RecordBatch:
    key_columns = {name: source_batch[name].take(row) for name in _DOC_KEY_COLUMNS}
    return pa.record_batch(
        key_columns
        | {"start": start.astype(np.int32), "windows": windows.astype(np.int32)}
        | extra_columns
    )
