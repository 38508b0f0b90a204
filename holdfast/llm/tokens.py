"""Tokenize texts into sequences using a public byte-level BPE vocabulary."""

import base64
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.chunks import (
    map_chunks,
    unflatten_bytes,
    flatten_bytes,
    to_list_array,
    concat_ranges,
)
from holdfast.llm.frames import text_or_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that this vocabulary family applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
_ENCODING_BATCH_BYTES = 8 << 20


class Tokenizer:
    """BPE tokenizer loaded from a tiktoken rank file, by default in `TOKENIZER_DIR`. Only the driver needs the file."""

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a rank file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
            )
        self.rank_file = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_bytes()
        self.end_of_text = max(map(int, self.rank_file.split()[1::2])) + 1

    def __getstate__(self) -> dict:
        return {"rank_file": self.rank_file, "end_of_text": self.end_of_text}

    @cached_property
    def encoding(self):
        """The tiktoken encoding. It defines no special tokens, so special-token strings are encoded as plain text."""
        # Import lazily so that other operators work without this optional dependency.
        import tiktoken

        fields = self.rank_file.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        return tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with `end_of_text` after each text, and the n + 1 text boundary offsets.

        A space followed by a non-whitespace character always starts a new token. Texts are split at these boundaries
        and the segments are deduplicated, so each is encoded only once.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)]] = (
            is_boundary[offsets]
        ) = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = unflatten_bytes(data, segment_offsets).dictionary_encode()
        distinct = segments.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
        encoded = pa.array(
            map(self.encoding.encode_ordinary, distinct), pa.list_(pa.int32())
        ).take(segments.indices)
        bounds = encoded.offsets.to_numpy()[np.searchsorted(segment_offsets, offsets)]
        return np.insert(
            encoded.values.to_numpy(), bounds[1:], self.end_of_text
        ), bounds + np.arange(len(bounds))


def token_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Return one row per sequence of at most `max_length` tokens: `key`, zero-based `part`, `token_ids` and `n_tokens`.

    Longer documents are split into multiple parts without truncation. Every document ends with the end-of-text id,
    and a null or empty document contains only that id. Duplicate rows produce duplicate sequences. Empty input produces
    empty output, and no other columns are read or returned.
    """
    if max_length < 1:
        raise ValueError(f"a sequence must hold at least one token, not {max_length}")

    def encode_sequences(texts: pa.Array) -> pa.Array:
        token_ids, bounds = tokenizer.encode(texts)
        part_counts = -(-np.diff(bounds) // max_length)
        row = np.repeat(np.arange(len(texts)), part_counts)
        starts = bounds[row] + max_length * concat_ranges(
            np.zeros_like(part_counts), part_counts
        )
        sequences = pa.ListArray.from_arrays(
            np.append(starts, len(token_ids)).astype(np.int32), token_ids
        )
        return to_list_array(row, sequences, len(texts))

    encoded = map_chunks(
        encode_sequences,
        "array<array<int>>",
        text_or_empty(text),
        limit=_ENCODING_BATCH_BYTES,
    )
    parts = docs.select(key, encoded.alias("parts")).select(
        key, F.posexplode("parts").alias("part", "token_ids")
    )
    return parts.withColumn("n_tokens", F.size("token_ids"))
