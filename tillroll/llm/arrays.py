"""NumPy views of Arrow text columns, shared by the operators that read whole texts
in tasks: bytes, words and ragged lists, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

# Bytes of text handled at once; only a single longer text makes a larger slice.
SLICE_BYTES = 2_000_000


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (or binary values) back to back, and where each begins
    and ends in them. Nulls are empty."""
    binary = pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type)
    if texts.null_count:
        texts = texts.fill_null(b"" if binary else "")
    texts = texts.cast(pa.large_binary() if binary else pa.large_string())
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``text_bytes`` of consecutive rows, ``size`` bytes or one row at a time."""
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow strings over ``data``, cut at ``offsets``."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow binary values over the bytes of ``data``, cut at byte ``offsets``."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """The words of texts (runs of anything but ASCII white space) and the number of
    words before each text, with A-Z in lower case if ``lower``."""
    found, starts = runs(data, offsets, (data != 32) & ((data < 9) | (data > 13)), lower)
    return found, np.searchsorted(starts, offsets)


def runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """The longest runs of bytes that are ``inside``, none across two texts, and where each
    starts in ``data``, with A-Z in lower case if ``lower``."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]  # a text's first word does not continue the text before
    kept = data[inside]
    if lower:
        kept = kept + np.uint8(32) * ((kept >= 65) & (kept <= 90))
    starts = np.flatnonzero(begins)
    before = np.concatenate([[0], np.cumsum(inside)])
    return string_array(kept, np.append(before[starts], len(kept))), starts


def hashed(found: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different strings of an array, a 64-bit hash of each, and which of them stands where."""
    coded = found.dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxh64_intdigest, distinct), np.uint64, len(distinct))
    return coded.dictionary, hashes, coded.indices.to_numpy(zero_copy_only=False)


def mixed(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """A hash of two 64-bit numbers in their order."""
    out = (a * np.uint64(0x9E3779B97F4A7C15)) ^ b
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The place of each hash in a bitmap of 2**``bits`` bits."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set in a packed ``bitmap``."""
    place = slots(hashes, (8 * len(bitmap)).bit_length() - 1)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]
