"""Removing passages that other documents already hold, word for word.

A passage is a window of 50 words, and only few windows repeat.  Windows are
therefore compared at two levels, half windows and then full ones: only where a
half-length window repeats can a full one.  At the first level even the half windows are thinned: every full window is stood for by the half window
in it with the smallest hash, so equal full windows always have the same stand-in
and about one position in thirteen is compared.  Where a stand-in occurs in two
different texts, the full windows it stands for are compared by 128-bit hashes.

Documents whose whole word sequences are equal count as one text at the first
level, so copies cost no comparisons: all but the one with the smallest id are
repeated passages from end to end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from sluice.workspace import stage_table

_WHOLE = -1  # the place of a row that stands for a document's whole word sequence


def _join(a: np.ndarray, b: np.ndarray, seed: int) -> np.ndarray:
    """One hash for each pair of neighbouring hashes."""
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15 + 2 * seed) + b
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def window_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash for each run of ``length`` words, built by doubling."""
    if len(words) < length:
        return words[:0]
    power, size, found, covered = words, 1, None, 0
    while True:
        if length & size:
            count = len(words) - covered - size + 1
            found = power[:count] if found is None else _join(found[:count], power[covered : covered + count], seed)
            covered += size
        if covered == length:
            return found
        power, size = _join(power[:-size], power[size:], seed), 2 * size


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _stand_ins(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each half window, and for each full window where its stand-in starts."""
    half = (window + 1) // 2
    halves = window_hashes(words, half)
    choices = np.lib.stride_tricks.sliding_window_view(halves, window - half + 1)
    return halves, choices.argmin(axis=1) + np.arange(len(choices))


def _first_level(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, hashes, texts = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                words = (text or "").encode().split()
                if len(words) < window:
                    continue
                whole = np.frombuffer(blake2b(b" ".join(words), digest_size=16).digest(), np.int64)
                halves, chosen = _stand_ins(_word_hashes(words), window)
                chosen = np.unique(chosen)
                rows.append(np.full(len(chosen) + 1, row))
                places.append(np.concatenate([[_WHOLE], chosen]))
                hashes.append(np.concatenate([whole[:1], halves[chosen].view(np.int64)]))
                texts.append(np.full(len(chosen) + 1, whole[1]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(places), pa.int32()),
                        pa.array(np.concatenate(hashes)), pa.array(np.concatenate(texts)),
                    ],
                    names=["id", "place", "hash", "text_hash"],
                )

    return find


def _second_level(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, first, second = [], [], [], []
            marks = batch.column("places").to_pylist()
            for row, text in enumerate(batch.column("text").to_pylist()):
                words = _word_hashes(text.encode().split())
                _, chosen = _stand_ins(words, window)
                repeated = np.zeros(len(words), bool)
                repeated[marks[row]] = True
                starts = np.flatnonzero(repeated[chosen])
                rows.append(np.full(len(starts), row))
                places.append(starts)
                first.append(window_hashes(words, window)[starts])
                second.append(window_hashes(words, window, seed=1)[starts])
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(places), pa.int32()),
                        pa.array(np.concatenate(first).view(np.int64)), pa.array(np.concatenate(second).view(np.int64)),
                    ],
                    names=["id", "place", "h1", "h2"],
                )

    return find


def _without(window: int):
    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, starts: pd.Series, copy: pd.Series) -> pd.DataFrame:
        found = []
        for text, begin, whole in zip(texts, starts, copy):
            words = text.encode().split()
            n = len(words)
            if whole:
                words = []
            elif begin is not None:
                change = np.zeros(n + 1, np.int64)
                begin = np.asarray(begin)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + window, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:n]) == 0).tolist()]
            found.append((n, n - len(words), b" ".join(words).decode()))
        return pd.DataFrame(found, columns=["n_words", "n_removed", "kept"])

    return cut


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50
) -> DataFrame:
    """``id_col, n_words, n_removed, kept`` for every row of ``docs``.

    Words are runs of anything but ASCII white space.  A word goes if it lies in a
    run of ``window`` words that a document with a smaller id holds too, as the
    documents stood on input; ``kept`` joins the others with single spaces.  Null
    and empty texts have no words.  Rows that share an id are one document to each
    other, so nothing is removed between them; rows with a null id are kept whole.
    Other columns are ignored.
    """
    if window < 2:
        raise ValueError("a passage has two words at least")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_field = StructField("id", rows.schema["id"].dataType)
    place = StructField("place", IntegerType())
    longs = lambda *names: [StructField(n, LongType()) for n in names]

    level = stage_table(rows.mapInArrow(_first_level(window), StructType([id_field, place, *longs("hash", "text_hash")])), "stand-ins")
    whole, halves = level.where(F.col("place") == _WHOLE), level.where(F.col("place") != _WHOLE)
    same = whole.groupBy("hash", "text_hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = whole.join(same, ["hash", "text_hash"]).where(F.col("id") > F.col("first")).select("id").distinct()
    repeated = (
        halves.groupBy("hash").agg(F.min("text_hash").alias("a"), F.max("text_hash").alias("b")).where("a != b").select("hash")
    )
    marks = (
        halves.select("hash", "id", "place").join(repeated, "hash").groupBy("id").agg(F.collect_list("place").alias("places"))
        .join(copies, "id", "left_anti")
    )

    # Every join below takes the texts dealt out by id, so they are shuffled once.
    keyed = rows.where(F.col("id").isNotNull())
    candidates = keyed.join(marks, "id").mapInArrow(_second_level(window), StructType([id_field, place, *longs("h1", "h2")]))
    first = candidates.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    starts = (
        candidates.join(first, ["h1", "h2"]).where(F.col("id") > F.col("first"))
        .groupBy("id").agg(F.collect_list("place").alias("starts"))
    )
    gone = (
        starts.select("id", "starts", F.lit(False).alias("copy"))
        .union(copies.select("id", F.lit(None).cast("array<int>"), F.lit(True)))
    )
    cut = _without(window)
    joined = keyed.join(gone, "id", "left").unionByName(
        rows.where(F.col("id").isNull()).select("*", F.lit(None).cast("array<int>").alias("starts"), F.lit(None).cast("boolean").alias("copy"))
    )
    result = joined.select("id", cut("text", "starts", F.coalesce("copy", F.lit(False))).alias("r"))
    return result.select(F.col("id").alias(id_col), "r.n_words", "r.n_removed", "r.kept")
