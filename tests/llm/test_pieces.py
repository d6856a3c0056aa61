"""Encoding and decoding with a SentencePiece vocabulary against the library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sluice.llm import jobs, piece_codec
from sluice.llm.piece_codec import PieceCodec, PieceColumns

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["a", "b", " ", "▁", "\n", "  ", "é", "日", "th", "ing", "\x00", "🙂", "<s>", "<0x41>", "\t", "   ", "ﬁ", "the ", "�", "\r", ".", "_x", "×"]
ODD = ["", " ", "▁", "\n", " " * 1000, "a" * 9000, "ab " * 3000, "no_space,yet.\nNext"]


def _texts() -> list[str]:
    draw = random.Random(3)
    return ODD + ["".join(draw.choices(PARTS, k=draw.randrange(30))) for _ in range(3000)]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


@pytest.fixture(scope="module")
def codec():
    with open(PATH, "rb") as f:
        return PieceCodec(f.read())


@pytest.mark.parametrize("remembered", [piece_codec.REMEMBERED_WORDS, 5])
def test_ids_and_texts_equal_the_library(library, codec, monkeypatch, remembered):
    monkeypatch.setattr(piece_codec, "REMEMBERED_WORDS", remembered)
    for text in _texts():
        ids = np.frombuffer(codec.encode(text), "<i4")
        assert ids.tolist() == library.encode(text), text
        assert codec.decode(ids) == library.decode(ids.tolist()), text
    codec.check()


def test_any_ids_decode_like_the_library(library, codec):
    draw = random.Random(4)
    for _ in range(3000):
        ids = [draw.choice([draw.randrange(600), draw.randrange(len(library))]) for _ in range(draw.randrange(12))]
        assert codec.decode(np.array(ids, "<i4")) == library.decode(ids), ids


def test_a_difference_from_the_library_stops_the_job(codec):
    codec.encode("fresh")
    codec.new_words.append(" word")
    codec.new_ids.append(b"\x05\x00\x00\x00")
    with pytest.raises(ValueError, match="'word'"):
        codec.check()


def test_columns_take_nulls_empty_tables_and_extra_columns(spark):
    codec = PieceColumns(spark, PATH)
    rows = spark.createDataFrame([(1, None, 5), (None, "a b", 6), (2, "", 7)], "doc_id int, text string, ids int")
    out = lambda df: df.select(
        F.size(codec.encode(F.col("text"))).alias("n"), codec.decode(codec.encode(F.col("text"))).alias("back")
    ).collect()
    assert sorted((r.n, r.back) for r in out(rows)) == [(0, ""), (0, ""), (2, "a b")]
    assert out(rows.limit(0)) == []
    assert rows.select(codec.decode(F.lit(None).cast("array<int>")).alias("t")).distinct().collect() == [("",)]


def test_digests_of_stored_documents(spark, tmp_path, library):
    rows = [(1, None), (2, "Two  words\n"), (3, "é 日本🙂"), (4, "x" * 5000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = {i: library.encode(text or "") for i, text in rows}
    want = {(i, len(ids[i]), sha(",".join(map(str, ids[i]))), sha(text or "")) for i, text in rows}
    assert set(map(tuple, jobs.encode_and_decode_pieces(spark, str(tmp_path)).collect())) == want
