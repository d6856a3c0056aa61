"""Counting the tokens of texts without producing them.

Each word starts as a linked list of byte symbols.  A heap holds the adjacent
pairs that the vocabulary can merge, lowest rank first and leftmost among equals.
Popping a pair joins its two symbols and offers the pairs on either side of the
new one.  The count is the number of bytes less the number of merges, so no ids
are kept.  A word of n bytes takes O(n log n) steps, however long.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sluice.llm.bytelevel import PieceWalk, Vocabulary


def merged_length(word: bytes, vocabulary: Vocabulary) -> int:
    """The number of tokens that ``word`` has once no pair can merge."""
    rank_of, byte_ids = vocabulary.merges.get, vocabulary.byte_ids
    symbols = [byte_ids[b] for b in word]
    n = len(symbols)
    heap = []
    offered = [-1] * n  # the rank of the pair that starts here, as last offered
    for i, pair in enumerate(zip(symbols, symbols[1:])):
        if found := rank_of(pair):
            offered[i] = found[0]
            heap.append((found[0], i, found[1]))
    heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    left_over = n
    while heap:
        rank, i, symbol = heappop(heap)
        if offered[i] != rank:
            continue  # one of its symbols has gone into another merge
        left_over -= 1
        gone = after[i]
        right = after[i] = after[gone]
        symbols[i] = symbol
        offered[i] = offered[gone] = -1
        if right < n:
            before[right] = i
            if found := rank_of((symbol, symbols[right])):
                offered[i] = found[0]
                heappush(heap, (found[0], i, found[1]))
        left = before[i]
        if left >= 0:
            offered[left] = -1
            if found := rank_of((symbols[left], symbol)):
                offered[left] = found[0]
                heappush(heap, (found[0], left, found[1]))
    return left_over


class TokenCounter:
    """Counts the tokens of whole texts; added tokens inside a text count as one."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.pieces: PieceWalk | None = None

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.pieces is None:
            self.pieces = PieceWalk(lambda word: merged_length(word, self.vocabulary), sum, self.vocabulary.specials)
        segments = self.pieces.segments(text)
        return sum(self.pieces.of(plain) for plain in segments[::2]) + len(segments) // 2


def token_count(spark: SparkSession, vocabulary_path: str, text: Column) -> Column:
    """The number of tokens of each text, as a long; null and empty texts have none.

    The vocabulary file is read once on the driver and broadcast (its size does
    not depend on the data).  Texts are counted whole, without begin or end
    tokens, truncation or padding.
    """
    shared = spark.sparkContext.broadcast(TokenCounter(Vocabulary(vocabulary_path)))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.count).astype("int64")

    return count(F.coalesce(text, F.lit("")))
