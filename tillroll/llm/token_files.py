"""Token ids in files that give random access to any token.

A file is a Parquet folder with one row per segment: a run of whole documents in
ascending doc_id order, whose ids are stored as directly addressable codes. An id is
split into chunks of eight bits, lowest first. Level 0 holds the first chunk of every
id, level k the next chunk of those ids that need one. A continuation bitmap per level
tells which these are, and a rank directory with the number of set bits before every
512 makes the place of token i on the next level one lookup and one short count, so no
block is ever decoded to read one token.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import binary_array, gather, slices, string_array, text_bytes
from tillroll.llm.pieces import Ids, Remembered, encode_texts
from tillroll.session import ship_library

MAGIC = b"TRDA"
BLOCK = 512  # bits between two entries of a rank directory


def pack_ids(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids."""
    levels = []
    rest = ids.astype(np.uint32)
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (BLOCK // 8)))
        ones = np.bitwise_count(bits.reshape(-1, BLOCK // 8)).sum(axis=1, dtype=np.uint32)
        levels.append((len(rest), (rest & 255).astype(np.uint8), bits, np.cumsum(ones, dtype=np.uint32) - ones))
        if not more.any():
            break
        rest = rest[more] >> 8
    head = MAGIC + struct.pack(f"<I{len(levels)}Q", len(levels), *(n for n, *_ in levels))
    return head + b"".join(part.astype(part.dtype.newbyteorder("<")).tobytes() for _, *parts in levels for part in parts)


class PackedIds:
    """Reads single ids or runs of ids out of packed codes."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a segment of packed token ids")
        (count,) = struct.unpack_from("<I", data, 4)
        sizes = struct.unpack_from(f"<{count}Q", data, 8)
        at, self.levels = 8 + 8 * count, []
        for n in sizes:
            blocks = -(-n // BLOCK)
            chunk = np.frombuffer(data, np.uint8, n, at)
            bits = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at + n)
            ranks = np.frombuffer(data, "<u4", blocks, at + n + len(bits))
            self.levels.append((chunk, bits, ranks))
            at += n + len(bits) + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """Token ``i``, by one step per level."""
        value = 0
        for k, (chunk, bits, ranks) in enumerate(self.levels):
            value |= int(chunk[i]) << (8 * k)
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            i = self._rank(bits, ranks, i)
        return value

    @staticmethod
    def _rank(bits: np.ndarray, ranks: np.ndarray, i: int) -> int:
        """Set bits before bit ``i``."""
        block = i // BLOCK
        whole = bits[block * BLOCK // 8 : i >> 3]
        part = int(bits[i >> 3]) & ((1 << (i & 7)) - 1) if i & 7 else 0
        return int(ranks[block]) + int(np.bitwise_count(whole).sum()) + part.bit_count()

    def run(self, start: int, stop: int) -> np.ndarray:
        """Tokens ``start`` to ``stop``."""
        out = np.zeros(stop - start, np.uint32)
        at = np.arange(stop - start)
        for k, (chunk, bits, ranks) in enumerate(self.levels):
            if start == stop:
                break
            out[at] |= chunk[start:stop].astype(np.uint32) << np.uint32(8 * k)
            flags = np.unpackbits(bits[start >> 3 : (stop + 7) >> 3], bitorder="little")[start & 7 :][: stop - start]
            at = at[flags.astype(bool)]
            start = self._rank(bits, ranks, start)
            stop = start + len(at)
        return out


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, segment_tokens: int = 1_000_000) -> None:
    """Tokenize ``text`` and write the ids of all documents below ``path``.

    ``tokenizer`` is the definition of a byte-level tokenizer for the tokenizers library
    (the text of its JSON file). Each document ends with ``end_id``; a null or empty text
    has only that. Documents are ordered by ``doc_id``, nulls first; rows that repeat a
    doc_id stay separate documents. A segment ends with the document that fills it.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # bounded by the vocabulary

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Remembered(_library_encoder(shared.value))
        part, begun, number = TaskContext.get().partitionId(), 0, 0
        ids, doc_ids, lengths = [], [], []

        def close() -> pa.RecordBatch:
            nonlocal begun, number, ids, doc_ids, lengths
            flat = np.concatenate(ids)
            row = {
                "part": part,
                "segment": number,
                "part_start": begun,
                "n_tokens": len(flat),
                "doc_ids": doc_ids,
                "lengths": lengths,
                "codes": pack_ids(flat),
            }
            begun, number, ids, doc_ids, lengths = begun + len(flat), number + 1, [], [], []
            return pa.RecordBatch.from_pylist([row], SEGMENT)

        held = 0
        for batch in batches:
            done = 0
            for data, offsets in slices(encode_texts(batch.column("text"), encode)):
                flat, cuts = data.view("<u4"), offsets // 4
                for i, doc_id in enumerate(batch.column("doc_id")[done : done + len(cuts) - 1].to_pylist()):
                    ids.append(np.append(flat[cuts[i] : cuts[i + 1]], np.uint32(end_id)))
                    doc_ids.append(doc_id)
                    lengths.append(len(ids[-1]))
                    held += lengths[-1]
                    if held >= segment_tokens:
                        yield close()
                        held = 0
                done += len(cuts) - 1
        if ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENT_COLUMNS).write.parquet(path)


SEGMENT_COLUMNS = (
    "part int, segment int, part_start long, n_tokens long, doc_ids array<long>, lengths array<long>, codes binary"
)
SEGMENT = pa.schema(
    [
        ("part", pa.int32()),
        ("segment", pa.int32()),
        ("part_start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("codes", pa.binary()),
    ]
)


def _library_encoder(definition: str):
    """Encode distinct pieces with the model of a byte-level tokenizer.

    The model spells bytes as printable characters: the visible ones of Latin-1 stand for
    themselves, the others for those from U+0100 on, in order."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(definition).model
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    spelled = {b: chr(b).encode() for b in visible} | {b: chr(0x100 + i).encode() for i, b in enumerate(hidden)}
    flat = np.frombuffer(b"".join(spelled[b] for b in range(256)), np.uint8)
    lengths = np.array([len(spelled[b]) for b in range(256)])
    starts = np.cumsum(lengths) - lengths

    def encode(pieces: pa.Array) -> Ids:
        data, offsets = text_bytes(pieces)
        cuts = np.concatenate([[0], np.cumsum(lengths[data])])[offsets]
        spelling = string_array(gather(flat, starts[data], lengths[data]), cuts).to_pylist()
        ids = [[token.id for token in model.tokenize(piece)] for piece in spelling]
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(count.sum())), np.cumsum(count) - count, count

    return encode


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, ``start`` (ids of all documents before
    it), ``n_tokens`` and its ids as little-endian unsigned 32-bit integers."""
    ship_library(spark)
    segments = spark.read.parquet(path)
    # One row for each part that was written, however many documents it holds.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, doc_ids, lengths, codes = (batch.column(c)[row].as_py() for c in ("first", "doc_ids", "lengths", "codes"))
                packed = PackedIds(codes)
                cuts = np.concatenate([[0], np.cumsum(np.array(lengths, np.int64))])
                ids = binary_array(packed.run(0, len(packed)), 4 * cuts)
                columns = [pa.array(doc_ids, pa.int64()), pa.array(first + cuts[:-1]), pa.array(lengths, pa.int64()), ids]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    placed = segments.join(before, "part").select(
        (F.col("before") + F.col("part_start")).alias("first"), "doc_ids", "lengths", "codes"
    )
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
