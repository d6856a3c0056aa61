"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of a word ends in one particular token, and what stands before that
token is the encoding of a shorter prefix.  So one token per prefix describes the
encodings of all prefixes.  An automaton over the vocabulary names the tokens
that end at each byte; the right one is the only one that can follow the last
token of the prefix before it.  Back-pointers from the end then give the ids.

Two tokens can stand side by side unless merging would have joined symbols across
their border first.  Along the border each token shows a chain of symbols, each
until the merge that takes it in; a pair across the border spoils the encoding if
it ranks before both of those merges.
"""

from __future__ import annotations

from struct import pack

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sluice.llm.bytelevel import PieceWalk, Vocabulary
from sluice.llm.token_counts import merged_length

#: Pairs of tokens whose compatibility is remembered per worker process, and as many
#: again that step back for them.
CACHED_PAIRS = 200_000
_NEVER = 1 << 60


class Codec:
    """Encodes texts to ids and back.

    Ids travel as bytes: unsigned 32-bit integers, little-endian, which is a
    third of the size of an array column and what tokenised datasets store.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        #: Tokens that merging can produce on their own; no encoding holds others.
        self.reachable = [
            i for i, raw in vocabulary.text.items()
            if i not in vocabulary.specials.values() and merged_length(raw, vocabulary) == 1
        ]
        self.pieces: PieceWalk | None = None
        self.table: list[bytes] = []

    def _prepare(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for i in self.reachable:
            raw = self.vocabulary.text[i]
            self.automaton.add_word(raw.decode("latin-1"), (len(raw), i))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.older: dict[tuple[int, int], bool] = {}
        self.pieces = PieceWalk(self._encode_packed, b"".join, self.vocabulary.specials)

    def _border(self, token: int, side: int) -> list[tuple[int, int]]:
        """The symbols that ``token`` shows at its left (0) or right (1) edge, each
        with the rank of the merge that takes it in."""
        shown, until = [(token, _NEVER)], token
        while parts := self.vocabulary.parts.get(until):
            shown.append((parts[side], self.vocabulary.merges[parts][0]))
            until = parts[side]
        return shown

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``left`` directly before ``right`` can occur in an encoding."""
        fits = self.older.get((left, right))
        if fits is None:
            merges, opposite = self.vocabulary.merges, self._border(right, 0)
            # Among equal ranks the leftmost pair merges first.
            fits = not any(
                (found := merges.get((a, b))) and found[0] < a_until and found[0] <= b_until
                for a, a_until in self._border(left, 1) for b, b_until in opposite
            )
        if len(self.pairs) >= CACHED_PAIRS:
            self.older, self.pairs = self.pairs, {}
        self.pairs[left, right] = fits
        return fits

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one word."""
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        known = self.pairs.get  # still valid, if a little behind, once the stores have swapped
        for end, ending in self.automaton.iter(word.decode("latin-1")):
            if last[end + 1] is None:
                length, token = ending
                start = end + 1 - length
                if start:
                    if (before := last[start]) is None:
                        continue
                    fits = known((before[1], token))
                    if not (self.compatible(before[1], token) if fits is None else fits):
                        continue
                last[end + 1] = ending
        ids, at = [], len(word)
        while at:
            length, token = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]

    def _encode_packed(self, word: bytes) -> bytes:
        ids = self.encode_word(word)
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        if self.pieces is None:
            self._prepare()
        found: list[bytes] = []
        for k, segment in enumerate(self.pieces.segments(text or "")):
            if k % 2:
                found.append(pack("<I", self.vocabulary.specials[segment]))
            else:
                found.append(self.pieces.of(segment))
        return b"".join(found)

    def decode(self, ids: bytes | None) -> str:
        if not self.table:
            self.table = [self.vocabulary.text.get(i, b"") for i in range(max(self.vocabulary.text) + 1)]
        return b"".join(map(self.table.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace")


class ColumnCodec:
    """``encode`` and ``decode`` as column functions over one shared vocabulary.

    The vocabulary file is read on the driver and broadcast; its size does not
    depend on the data.
    """

    def __init__(self, spark: SparkSession, vocabulary_path: str) -> None:
        shared = spark.sparkContext.broadcast(Codec(Vocabulary(vocabulary_path)))

        @F.pandas_udf("binary")
        def encode(texts: pd.Series) -> pd.Series:
            return texts.map(shared.value.encode)

        @F.pandas_udf("string")
        def decode(ids: pd.Series) -> pd.Series:
            return ids.map(shared.value.decode)

        @F.pandas_udf("ids binary, text string")
        def round_trip(texts: pd.Series) -> pd.DataFrame:
            ids = texts.map(shared.value.encode)
            return pd.DataFrame({"ids": ids, "text": ids.map(shared.value.decode)})

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column) -> Column:
        """The ids of each whole text as little-endian unsigned 32-bit integers;
        null and empty texts have no ids.  Added tokens in a text become their id."""
        return self._encode(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The text of each list of ids; bytes that are no UTF-8 become U+FFFD."""
        return self._decode(F.coalesce(ids, F.lit(b"")))

    def round_trip(self, text: Column) -> Column:
        """A struct of each text's ``ids`` and the ``text`` they decode to, in one pass
        over the data and with half the worker processes of two."""
        return self._round_trip(F.coalesce(text, F.lit("")))
