"""Byte-level BPE against the library that the vocabulary files are made for."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from tillroll.llm import bpe
from tillroll.llm.pieces import SPLIT_PATTERN

ODD_TEXTS = [
    None,
    "",
    " ",
    "   \n\n  a  b \t c\n",
    "it's  we'll 'tis x   y　z \x1c \x85 q",
    "naïve café 12345 ½ №7 日本語 テスト です 한국어 😀😀 end ",
    "a" * 3000,
    "supercalifragilisticexpialidocious" * 20,
    "<|endoftext|> is text",
    "x" * 130 + " " + "é" * 70,
    "don't we'LL they're're ''s 's 'll've x'dx 'stop' '",
    "ends with '",
    "s 'r",
    "\n    indented\n        code  = 1\n",
]


@pytest.fixture(scope="module")
def tokens():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(tokens):
    ranks = {t: i for i, t in enumerate(tokens)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(n: int) -> list[str]:
    rng = random.Random(7)
    parts = ["the", "ing", "Ver", "éê", "12", " ", "  ", "\n", "'s", "'", "re", ".", "ß", " ", " ", "日", "<", "q"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(n)]


def test_ids_match_the_library_and_decode_to_the_text(spark, tokens, library):
    texts = ODD_TEXTS + random_texts(400)
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(3)
    ids = docs.select("*", bpe.encode_text(spark, "text", tokens).alias("ids"))
    rows = ids.select("*", bpe.decode_ids(spark, "ids", tokens).alias("decoded")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode_ordinary(row.text or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == expected, row.text
        assert bytes(row.decoded).decode() == (row.text or "")


def test_empty_table(spark, tokens):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(bpe.encode_text(spark, "text", tokens)).count() == 0
