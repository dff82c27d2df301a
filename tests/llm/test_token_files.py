"""Token files: random access, runs and whole documents against the tokenizer itself."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.token_files import PackedIds, pack_ids, read_tokens, write_tokens


@pytest.mark.parametrize("highest", [1, 255, 256, 50_257, 2**32 - 1])
def test_any_token_of_packed_ids_is_read_alone_or_in_a_run(highest):
    rng = np.random.default_rng(3)
    ids = np.minimum(rng.zipf(1.2, 5000), highest).astype(np.uint32)
    packed = PackedIds(pack_ids(ids))
    assert len(packed) == len(ids)
    assert [packed[i] for i in range(0, 5000, 7)] == ids[::7].tolist()
    for start, stop in [(0, 5000), (0, 0), (511, 1025), (4999, 5000), (17, 3000)]:
        assert packed.run(start, stop).tolist() == ids[start:stop].tolist()


def test_no_ids():
    assert PackedIds(pack_ids(np.zeros(0, np.uint32))).run(0, 0).tolist() == []


def test_documents_come_back_in_order(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {9: "The end.", 3: None, 5: "", 7: "été  à\n\n la  mer <|endoftext|>" * 60, -2: "it's 1999\t", None: "x"}
    docs = spark.createDataFrame([(k, v, "extra") for k, v in texts.items()], "doc_id long, text string, ids string")
    write_tokens(docs.repartition(4), f"{scratch}/tokens", open(path).read(), segment_tokens=50)
    rows = sorted(read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, -2, 3, 5, 7, 9]
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    start = 0
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert (row.start, row.n_tokens) == (start, len(expected))
        start += len(expected)


def test_empty_table(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", open(path).read())
    assert read_tokens(spark, f"{scratch}/none").count() == 0
