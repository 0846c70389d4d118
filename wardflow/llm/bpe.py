"""Byte-level BPE encoding and decoding of text columns, using a token rank file.

Each task pre-tokenizes its texts into pieces and encodes each distinct piece once. Pieces are
bucketed by length into padded matrices. In every iteration, each row merges its leftmost
lowest-rank pair and shifts the remaining tokens left. Only the ranks of the two pairs adjacent to
the merge are recomputed. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from wardflow.llm.batches import (
    expand_ranges,
    flatten_lists,
    unflatten_lists,
    map_chunks,
    sizes_to_offsets,
)
from wardflow.llm.text import encode_utf8

# Standard pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix merging costs O(width^2) per row, so longer pieces use an equivalent heap-based merge.
MATRIX_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Open-addressing hash table that maps a pair of adjacent tokens to their merged token."""

    FREE = -1
    MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self._bits = (3 * len(merged) + 1).bit_length()
        self._keys = np.full(1 << self._bits, self.FREE)
        self._merged = np.full(1 << self._bits, NO_MERGE, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            is_free = self._keys[slots] == self.FREE
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._after(slots[~inserted])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token id, which is also its rank, or `NO_MERGE`."""
        keys, slots = self._locate(left.ravel(), right.ravel())
        colliding = np.arange(len(keys))
        found = self._keys[slots]
        while len(
            colliding := colliding[(found != keys[colliding]) & (found != self.FREE)]
        ):
            slots[colliding] = self._after(slots[colliding])
            found = self._keys[slots[colliding]]
        return self._merged[slots].reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (keys.view(np.uint64) * self.MULTIPLIER >> 64 - self._bits).view(
            np.int64
        )

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


class ByteBpe:
    """Byte-level BPE tokenizer without special tokens. `ranks` must contain all 256 single bytes.

    The methods are column expressions, so duplicate rows, extra columns and empty tables need no
    special handling. When pairs tie on rank, the leftmost is merged first.

    `pattern` classifies letters and digits by the Unicode version of the installed `regex` package.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._pattern = pattern
        self._padding = max(tokens_by_rank) + 1
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(self._padding)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        self._pairs = MergeTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a local file with a base64 token and its rank per line. Only the driver reads it."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids. Null or empty text returns an empty array."""
        return map_chunks(encode_utf8(text), self._encode, "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode ids to bytes. The result is empty for a null array, null if any id is unknown."""
        return map_chunks(ids, self._decode, "binary")

    def round_trip(self, text: Column) -> Column:
        """Run `encode` and `decode` in a single pass and return a struct.

        The fields are `token_ids`, `packed` (the ids as little-endian 32-bit integers, the format
        used in training files) and `decoded` (the bytes decoded from the ids).
        """
        return_type = "token_ids array<int>, packed binary, decoded binary"
        return map_chunks(encode_utf8(text), self._round_trip, return_type)

    def _round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self._encode(texts)
        packed = pa.array(
            [row.values.to_numpy().astype("<u4").tobytes() for row in ids]
        )
        fields = {"token_ids": ids, "packed": packed, "decoded": self._decode(ids)}
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids, lengths = flatten_lists(id_lists)
        valid = (ids >= 0) & (ids < self._padding)
        tokens = self._tokens.take(
            pa.array(np.where(valid, ids, 0).astype(np.int32), mask=~valid)
        )
        return pc.binary_join(unflatten_lists(tokens, lengths), b"")

    def _encode(self, texts: pa.Array) -> pa.Array:
        pretokenize = regex.compile(self._pattern).findall
        pieces = [
            pretokenize(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        dict_array = pa.array(
            list(chain.from_iterable(pieces)), pa.string()
        ).dictionary_encode()
        piece_ids = self._encode_pieces(dict_array.dictionary.cast(pa.binary())).take(
            dict_array.indices
        )
        text_offsets = piece_ids.offsets.take(
            sizes_to_offsets(np.array(list(map(len, pieces))))
        )
        return pa.ListArray.from_arrays(text_offsets, piece_ids.values)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece by merging its byte ids in place, then drop the leftover padding."""
        lengths = pc.binary_length(pieces).to_numpy()
        offsets = sizes_to_offsets(lengths)
        joined = pc.binary_join(unflatten_lists(pieces, np.array([len(pieces)])), b"")[
            0
        ].as_py()
        ids = self._byte_ids[np.frombuffer(joined, np.uint8)]

        # A piece in the vocabulary maps directly to its id, even if merging would not produce it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        is_token = vocab_ids >= 0
        ids[is_token.repeat(lengths)] = self._padding
        ids[offsets[:-1][is_token]] = vocab_ids[is_token]

        buckets = np.where(is_token, -1, np.searchsorted(MATRIX_WIDTHS, lengths))
        for bucket, width in enumerate(MATRIX_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            positions = expand_ranges(offsets[rows], lengths[rows])
            mask = np.arange(width + 1) < lengths[rows, None]
            matrix = np.full(mask.shape, self._padding, np.int32)
            matrix[mask] = ids[positions]
            ids[positions] = self._merge_rows(matrix)[mask]
        if len(long_rows := np.flatnonzero(buckets == len(MATRIX_WIDTHS))):
            ranks = {token: rank for rank, token in enumerate(self._tokens.to_pylist())}
            for start, stop in zip(offsets[long_rows], offsets[long_rows + 1]):
                merged = _merge_long_piece(joined[start:stop], ranks)
                ids[start:stop] = self._padding
                ids[start : start + len(merged)] = merged

        non_padding = ids != self._padding
        return unflatten_lists(
            ids[non_padding], np.diff(sizes_to_offsets(non_padding)[offsets])
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply all merges to each row. The last column must be padding, which never merges."""
        result = np.full_like(ids, self._padding)
        ranks = np.full_like(ids, NO_MERGE)
        ranks[:, :-1] = self._pairs.lookup(ids[:, :-1], ids[:, 1:])
        source_rows = np.arange(len(ids))
        while len(source_rows):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(pos)), pos]
            active = merged != NO_MERGE
            result[source_rows[~active], : ids.shape[1]] = ids[~active]
            source_rows, ids, ranks, pos, merged = (
                a[active] for a in (source_rows, ids, ranks, pos, merged)
            )

            shift_mask = np.arange(ids.shape[1] - 1) > pos[:, None]
            ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
            ranks = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
            rows = np.arange(len(pos))
            ids[rows, pos] = merged
            ranks[rows, pos] = self._pairs.lookup(merged, ids[rows, pos + 1])
            ranks[rows, pos - 1] = self._pairs.lookup(ids[rows, pos - 1], merged)
        return result


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Repeatedly merge the leftmost lowest-rank pair using a heap, in O(n log n) time."""
    size = len(piece)
    token_end = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and token_end[start] < size:
            stop = token_end[token_end[start]]
            if (rank := ranks.get(piece[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, stop))

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, stop = heapq.heappop(heap)
        if (middle := token_end[start]) and token_end[middle] == stop:
            token_end[start], token_end[middle], prev_start[stop] = stop, 0, start
            push_candidate(prev_start[start])
            push_candidate(start)
    return [
        ranks[piece[start:stop]] for start, stop in enumerate(token_end[:size]) if stop
    ]
