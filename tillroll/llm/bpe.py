"""Byte-level BPE: texts to token ids and back, by the ranks of a vocabulary file.

Distinct pieces of text are merged together in padded NumPy matrices, one matrix per
length class: in every round each row merges its leftmost pair of lowest rank, found
in a hash table of token pairs, and finished rows leave the matrix. Ids are kept as
binary values of little-endian unsigned 32-bit integers, the form that training
files use; a null text has no tokens.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import binary_array, gather, slices, text_bytes
from tillroll.llm.pieces import Ids, encode_texts
from tillroll.session import ship_library

# No merge: higher than any rank.
NONE = np.int32(2**31 - 1)
# Widths of the padded matrices. Longer pieces are merged one by one with a heap.
WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PairTable:
    """Rank of the token that two tokens make, by open addressing in NumPy arrays."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NONE, np.int32)
        keys = np.array([left << 32 | right for left, right in pairs], np.int64)
        ranks = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._home(keys)
        while len(keys):
            free = self.keys[slots] == -1
            _, first = np.unique(slots, return_index=True)
            put = np.zeros(len(keys), bool)
            put[first] = free[first]
            self.keys[slots[put]], self.ranks[slots[put]] = keys[put], ranks[put]
            keys, ranks, slots = keys[~put], ranks[~put], (slots[~put] + 1) & (len(self.keys) - 1)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slots = self._home(keys)
        found = np.where(self.keys[slots] == keys, self.ranks[slots], NONE)
        other = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        while len(other):
            slots[other] = (slots[other] + 1) & (len(self.keys) - 1)
            held = self.keys[slots[other]]
            hit = other[held == keys[other]]
            found[hit] = self.ranks[slots[hit]]
            other = other[(held != keys[other]) & (held != -1)]
        return found


class Vocabulary:
    """Tokens by id with what encoding needs: ids by token and the ranks of pairs."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ids = {token: i for i, token in enumerate(tokens) if token}
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left, right] = rank
        self.pairs = PairTable(pairs)

        # Tokens that no merges lead to; such a piece is a token all the same.
        whole = pa.array([t.decode() for t in tokens if t and _is_text(t)], pa.large_string())
        _, _, count = self.merge(whole)
        self.unreached = whole.filter(pa.array(count > 1))

    def encode(self, pieces: pa.Array) -> Ids:
        """Token ids of distinct pieces."""
        flat, first, count = self.merge(pieces)
        if len(self.unreached):
            for row in np.flatnonzero(pc.is_in(pieces, self.unreached)):
                flat[first[row]], count[row] = self.ids[pieces[row].as_py().encode()], 1
        return flat, first, count

    def merge(self, pieces: pa.Array) -> Ids:
        """Merge the bytes of pieces, in one padded matrix per length class."""
        data, offsets = text_bytes(pieces)
        ids = self.byte_ids[data]
        first, count = offsets[:-1], np.diff(offsets)
        sizes, low = count.copy(), 0
        for width in WIDTHS:
            rows = np.flatnonzero((sizes > low) & (sizes <= width))
            low = width
            if len(rows):
                self._merge_matrix(ids, first, count, rows, width)
        for row in np.flatnonzero(sizes > low):
            merged = self._merge_long(data[offsets[row] : offsets[row + 1]].tobytes())
            ids[first[row] : first[row] + len(merged)], count[row] = merged, len(merged)
        return ids, first, count

    def _merge_matrix(self, flat: np.ndarray, first: np.ndarray, count: np.ndarray, rows: np.ndarray, width: int) -> None:
        """Merge the ids of ``rows`` in place; ``count`` gets how many are left."""
        column = np.arange(width)
        sizes = count[rows]
        ids = flat[np.minimum(first[rows, None] + column, len(flat) - 1)]
        ids[column >= sizes[:, None]] = -1
        ranks = np.full(ids.shape, NONE, np.int32)
        both = ids[:, 1:] >= 0
        ranks[:, :-1][both] = self.pairs.find(ids[:, :-1][both], ids[:, 1:][both])
        while True:
            best = ranks.argmin(axis=1)  # the leftmost of the lowest
            rank = ranks[np.arange(len(ids)), best]
            done = rank == NONE
            if done.any():
                kept = np.arange(ids.shape[1]) < sizes[done, None]
                flat[(first[rows[done], None] + np.arange(ids.shape[1]))[kept]] = ids[done][kept]
                count[rows[done]] = sizes[done]
                ids, ranks, rows, sizes, best, rank = (x[~done] for x in (ids, ranks, rows, sizes, best, rank))
            if not len(ids):
                return
            at = np.arange(len(ids))
            ids[at, best] = rank
            keep = np.ones(ids.shape, bool)
            keep[at, best + 1] = False  # every row loses one place
            ids, ranks = ids[keep].reshape(len(ids), -1), ranks[keep].reshape(len(ids), -1)
            sizes = sizes - 1
            ranks[at, best] = NONE
            for left in (best - 1, best):  # only the pairs beside the new token change
                near = np.flatnonzero((left >= 0) & (left + 1 < sizes))
                ranks[near, left[near]] = self.pairs.find(ids[near, left[near]], ids[near, left[near] + 1])

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, in n log n steps."""
        tokens = [bytes([b]) for b in piece]
        after = list(range(1, len(tokens) + 1))
        before = list(range(-1, len(tokens) - 1))
        heap: list[tuple[int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(tokens):
                rank = self.ids.get(tokens[left] + tokens[after[left]])
                if rank is not None:
                    heapq.heappush(heap, (rank, left))

        for i in range(len(tokens)):
            offer(i)
        while heap:
            rank, left = heapq.heappop(heap)
            right = after[left]
            if right >= len(tokens) or not tokens[left] or tokens[left] + tokens[right] != self.tokens[rank]:
                continue  # one of the two has been merged since
            tokens[left], tokens[right] = self.tokens[rank], b""
            after[left] = after[right]
            if after[left] < len(tokens):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [self.ids[t] for t in tokens if t]


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


def encode_text(spark: SparkSession, text: Column | str, tokens: list[bytes]) -> Column:
    """Token ids of a text column. Null and empty texts have none."""
    ship_library(spark)
    shared = spark.sparkContext.broadcast(tokens)  # bounded by the vocabulary

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(shared.value)
        for texts in batches:
            yield encode_texts(texts, vocabulary.encode)

    return encode(text)


def decode_ids(spark: SparkSession, ids: Column | str, tokens: list[bytes]) -> Column:
    """The bytes that token ids stand for. Null ids give empty bytes."""
    ship_library(spark)
    shared = spark.sparkContext.broadcast(tokens)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        flat = np.frombuffer(b"".join(shared.value), np.uint8)
        lengths = np.fromiter(map(len, shared.value), np.int64, len(shared.value))
        starts = np.cumsum(lengths) - lengths
        for column in batches:
            parts = [pa.array([], pa.binary())]
            for data, offsets in slices(column):
                here = data.view("<u4")
                sizes = lengths[here]
                before = np.concatenate([[0], np.cumsum(sizes)])
                parts.append(binary_array(gather(flat, starts[here], sizes), before[offsets // 4]))
            yield pa.concat_arrays(parts)

    return decode(ids)
