"""Splitting whole texts as byte-level tokenizers do, and encoding each distinct piece once.

Byte-level tokenizers merge only within the matches of a split pattern. The matches of a
few megabytes of text are found at once in NumPy arrays, Arrow finds the distinct ones,
and the ids of a text are put together from those of its pieces.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillroll.llm.arrays import binary_array, gather, slices, string_array

# How a text is split before merging, in the notation of the vocabularies' makers:
# contractions, then letters, numbers and other characters with one space before them
# at most, then white space, whose last character is left to what follows.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

OTHER, LETTER, NUMBER, SPACE = range(4)


@cache
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, range(0xD800))) + " " * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    kinds[0xD800:0xE000] = OTHER
    return kinds


def split_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes at which the matches of ``SPLIT_PATTERN`` begin in texts back to back."""
    code = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    place = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each character
    kind = character_kinds()[code]
    text_start = np.zeros(len(code) + 1, bool)
    text_start[np.searchsorted(place, offsets)] = True
    same = np.zeros(len(code), bool)
    same[1:] = kind[1:] == kind[:-1]
    same &= ~text_start[:-1]
    begins = ~same
    # White space before something visible: its last character stands alone, or with
    # what follows if it is a plain space.
    last_space = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~text_start[1:-1])
    begins[last_space] = True
    begins[last_space[code[last_space] == 32] + 1] = False
    # A contraction is a match of its own where one can begin at the apostrophe.
    marks = np.flatnonzero((code == ord("'")) & begins)
    ends = np.searchsorted(np.flatnonzero(text_start), marks, "right")
    room = np.flatnonzero(text_start)[ends] - marks
    following = [np.where(room > k, code[np.minimum(marks + k, len(code) - 1)], 0) for k in (1, 2)]
    one = np.isin(following[0], [ord(c) for c in "stmd"])
    two = np.zeros(len(marks), bool)
    for a, b in ("re", "ve", "ll"):
        two |= (following[0] == ord(a)) & (following[1] == ord(b))
    begins[marks[one | two] + 1] = False
    after = marks + np.where(one, 2, 3)
    after = after[(one | two) & (np.where(one, 2, 3) < room)]
    begins[after] |= kind[after] == LETTER
    return place[begins]


# Ids of pieces, back to back in any order, and where those of each piece begin and how
# many there are.
Ids = tuple[np.ndarray, np.ndarray, np.ndarray]


def encode_texts(texts: pa.Array, encode: Callable[[pa.Array], Ids]) -> pa.Array:
    """Token ids of every text as little-endian unsigned 32-bit integers, given a
    function that encodes distinct pieces."""
    parts = [pa.array([], pa.binary())]
    for data, offsets in slices(texts):
        starts = split_texts(data, offsets)
        coded = string_array(data, np.append(starts, len(data))).dictionary_encode()
        flat, first, count = encode(coded.dictionary)
        picks = coded.indices.to_numpy(zero_copy_only=False)
        before = np.concatenate([[0], np.cumsum(count[picks])])
        tokens = gather(flat.astype("<u4", copy=False), first[picks], count[picks])
        parts.append(binary_array(tokens, 4 * before[np.searchsorted(starts, offsets)]))
    return pa.concat_arrays(parts)


class Remembered:
    """``encode`` with the pieces of earlier calls looked up, up to ``limit`` pieces; then it
    starts afresh."""

    def __init__(self, encode: Callable[[pa.Array], Ids], limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self.pieces = pa.array([], pa.large_string())
        self.ids: Ids = (np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def __call__(self, pieces: pa.Array) -> Ids:
        if len(self.pieces) > self.limit:
            self._forget()
        known = pc.index_in(pieces, self.pieces).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = known < 0
        known[new] = len(self.pieces) + np.arange(new.sum())
        unknown = pieces.filter(pa.array(new))
        flat, first, count = self.encode(unknown)
        first = first + len(self.ids[0])
        self.ids = tuple(map(np.concatenate, zip(self.ids, (flat, first, count))))
        self.pieces = pa.concat_arrays([self.pieces, unknown])
        return self.ids[0], self.ids[1][known], self.ids[2][known]
