"""Token counts, encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm.bpe_codec import Codec, ColumnCodec
from sluice.llm.bytelevel import Vocabulary
from sluice.llm.token_counts import TokenCounter, token_count

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    "", " ", " a", "a  b\t c ", " \n b", "it's 'll", "<|endoftext|>a <|endoftext|>", "<|endoftext", "é" * 300, "ab" * 5000,
    "\x00\x1c \x85 x", "🙂👩‍👩‍👧", "٣٤ ² Ⅷ 12", "日本語", "a՘b \U0003fc3b1", "\n" * 70,
]


def _texts() -> list[str]:
    draw = random.Random(7)
    parts = ["a", "b", " ", "\n", "'s", "é", "1", "!", "the", "ing", "  ", "\t", " th", "tion"]
    return ODD + ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(500)]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH)


def test_counts_and_ids_equal_the_library(library):
    vocabulary = Vocabulary(PATH)
    counter, codec = TokenCounter(vocabulary), Codec(vocabulary)
    for text in _texts():
        ids = library.encode(text, add_special_tokens=False).ids
        packed = codec.encode(text)
        assert counter.count(text) == len(ids), text
        assert np.frombuffer(packed, "<u4").tolist() == ids, text
        assert codec.decode(packed) == text == library.decode(ids, skip_special_tokens=False)


def test_columns_take_nulls_and_empty_tables(spark):
    codec = ColumnCodec(spark, PATH)
    rows = spark.createDataFrame([(1, None, 5), (None, "a b", 6)], "doc_id int, text string, n_tokens int")
    out = lambda df: df.select(
        "doc_id", token_count(spark, PATH, F.col("text")).alias("n"), codec.decode(codec.encode(F.col("text"))).alias("back")
    ).collect()
    assert sorted((r.n, r.back) for r in out(rows)) == [(0, ""), (2, "a b")]
    assert out(rows.limit(0)) == []
