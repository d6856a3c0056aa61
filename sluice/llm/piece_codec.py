"""Exact encoding and decoding with merge-type SentencePiece vocabularies.

A text is a row of characters, with each space shown as a bar.  An agenda holds
the adjacent pairs that together make a piece, best score first and leftmost among
equals.  Taking a pair off it joins the two symbols and puts the pairs on either
side of the new one on it.  Symbols that are no piece in the end are spelled out
in bytes.

No piece goes on past a word into the space after it, nor, in usual vocabularies,
past a letter into a sign or over a line feed.  So words are encoded one at a time
and remembered.  At the end of every Arrow batch the ``sentencepiece``
library encodes the words that were new in it; a difference stops the job.
"""

from __future__ import annotations

import codecs
import re
from heapq import heapify, heappop, heappush
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

#: Words remembered per worker process, and as many again that step back for them;
#: about 200 bytes each.
REMEMBERED_WORDS = 300_000

_BAR = "▁"
#: Text cut where no piece crosses: before spaces; and in most vocabularies also
#: around line feeds and between a letter and what is neither letter nor space.
_LETTER = "a-zA-Z\u00C0-\u024F"
_AT_SPACES = re.compile(" +[^ ]*")
_AT_SIGNS = re.compile(rf"\n| *[^ \n{_LETTER}]*[{_LETTER}]+| *[^ \n{_LETTER}]+| +")
_CROSSES_SIGNS = re.compile(rf"[{_LETTER}][^ {_LETTER}]|\n")


def _one_mark_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("one-mark-per-byte", _one_mark_per_byte)


class PieceCodec:
    """Encodes texts to ids and back with the vocabulary in ``model``, the bytes of
    a model file.

    Models whose options change a text before it is encoded, or whose pieces cross
    from a word into a space, are refused rather than encoded differently.
    """

    def __init__(self, model: bytes) -> None:
        spec = ModelProto.FromString(model)
        kinds = ModelProto.SentencePiece
        before, trained = spec.normalizer_spec, spec.trainer_spec
        kind_of = [p.type for p in spec.pieces]
        if (
            trained.model_type != trained.BPE or not trained.byte_fallback or trained.treat_whitespace_as_suffix
            or before.precompiled_charsmap or before.remove_extra_whitespaces
            or not (before.add_dummy_prefix and before.escape_whitespaces)
            or {kinds.USER_DEFINED, kinds.UNUSED} & set(kind_of)
            or any(_BAR in p.piece.lstrip(_BAR) for p in spec.pieces)
        ):
            raise ValueError("not a plain merge-type vocabulary with byte pieces")
        self.pieces = {
            p.piece.replace(_BAR, " "): (-p.score, i) for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL
        }
        self.byte_ids = [0] * 256
        self.shown: list[bytes] = []
        for i, p in enumerate(spec.pieces):
            if p.type == kinds.BYTE:
                byte = int(p.piece[3:5], 16)
                self.byte_ids[byte] = i
                self.shown.append(bytes([byte]))
            elif p.type == kinds.CONTROL:
                self.shown.append(b"")
            else:
                self.shown.append((trained.unk_surface if p.type == kinds.UNKNOWN else p.piece.replace(_BAR, " ")).encode())
        self.barred = {i for piece, (_, i) in self.pieces.items() if piece.startswith(" ")}
        self.cut = (_AT_SPACES if any(map(_CROSSES_SIGNS.search, self.pieces)) else _AT_SIGNS).findall
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.model, self.library = model, None
        self.new_words: list[str] = []
        self.new_ids: list[bytes] = []

    def merged(self, word: str) -> list[int]:
        """The ids of one word, which starts with its spaces."""
        known = self.pieces.get
        symbols: list[str] = list(word)
        n = len(symbols)
        agenda = []
        for i in range(n - 1):
            pair = symbols[i] + symbols[i + 1]
            if found := known(pair):
                agenda.append((found[0], i, pair))
        if agenda:
            heapify(agenda)
            after, before = list(range(1, n + 1)), list(range(-1, n - 1))
            while agenda:
                _, i, pair = heappop(agenda)
                gone = after[i]
                if gone >= n or not symbols[i] or len(symbols[i]) + len(symbols[gone]) != len(pair):
                    continue  # one of the two has gone into another merge
                symbols[i], symbols[gone] = pair, ""
                right = after[i] = after[gone]
                if right < n:
                    before[right] = i
                    longer = pair + symbols[right]
                    if found := known(longer):
                        heappush(agenda, (found[0], i, longer))
                if (left := before[i]) >= 0:
                    longer = symbols[left] + pair
                    if found := known(longer):
                        heappush(agenda, (found[0], left, longer))
        ids: list[int] = []
        for symbol in symbols:
            if symbol:
                if found := known(symbol):
                    ids.append(found[1])
                else:
                    ids.extend(self.byte_ids[b] for b in symbol.replace(" ", _BAR).encode())
        return ids

    def _new(self, word: str) -> bytes:
        packed = self.older.get(word)
        if packed is None:
            ids = self.merged(word)
            packed = pack(f"<{len(ids)}i", *ids)
            self.new_words.append(word)
            self.new_ids.append(packed)
        if len(word) < 64:
            if len(self.words) >= REMEMBERED_WORDS:
                self.older, self.words = self.words, {}
            self.words[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """The ids as 32-bit integers, little-endian; null and empty texts have none."""
        if not text:
            return b""
        known, new = self.words.get, self._new
        return b"".join([known(word) or new(word) for word in self.cut(" " + text.replace(_BAR, " "))])

    def check(self) -> None:
        """Compare the words encoded since the last call with the library's ids."""
        if self.library is None:
            self.library = SentencePieceProcessor(model_proto=self.model)
        # The library puts a space in front itself.  Words without one follow a line feed.
        opening = pack("<2i", *self.merged(" "), *self.merged("\n"))
        texts = [word[1:] if word[0] == " " else "\n" + word for word in self.new_words]
        ours = [packed if word[0] == " " else opening + packed for word, packed in zip(self.new_words, self.new_ids) if word != " "]
        self.new_words, self.new_ids = [], []
        theirs = self.library.encode(texts)
        if b"".join(ours) != np.fromiter(chain.from_iterable(theirs), "<i4").tobytes():
            pairs = zip(filter(None, texts), ours, filter(None, theirs))
            text = next(t for t, packed, ids in pairs if np.frombuffer(packed, "<i4").tolist() != ids)
            raise ValueError(f"the sentencepiece library encodes {text!r} differently")

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids, without the space that encoding puts in front."""
        ids = ids.tolist()
        text = b"".join(map(self.shown.__getitem__, ids)).decode("utf-8", "one-mark-per-byte")
        first = next((i for i in ids if self.shown[i]), None)
        return text[1:] if first in self.barred else text


class PieceColumns:
    """``encode``, ``decode`` and ``round_trip`` as column functions over one model file.

    The file is read on the driver and broadcast; its size does not depend on the data.
    """

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        with open(model_path, "rb") as f:
            model = f.read()
        PieceCodec(model)  # refuses unfit models before a job starts
        shared = spark.sparkContext.broadcast(_OnDemand(model))

        def encoded(texts: pa.Array) -> pa.ListArray:
            codec = shared.value.codec()
            packed = [codec.encode(text) for text in texts.to_pylist()]
            codec.check()
            ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype="int32")
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))

        def decoded(ids: pa.ListArray) -> pa.Array:
            codec, flat = shared.value.codec(), ids.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum([0, *ids.value_lengths().to_pylist()])
            return pa.array([codec.decode(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.string())

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return encoded(texts)

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            return decoded(ids)

        @F.arrow_udf("ids array<int>, text string")
        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encoded(texts)
            return pa.StructArray.from_arrays([ids, decoded(ids)], ["ids", "text"])

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column) -> Column:
        """The ids of each whole text, without begin or end ids; null and empty texts have none."""
        return self._encode(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The text of each list of ids; null and empty lists give an empty text, bytes
        that are no UTF-8 become U+FFFD."""
        return self._decode(F.coalesce(ids, F.array().cast("array<int>")))

    def round_trip(self, text: Column) -> Column:
        """A struct of each text's ``ids`` and the ``text`` they decode to, in one pass."""
        return self._round_trip(F.coalesce(text, F.lit("")))


class _OnDemand:
    """Carries a model to the workers, each of which builds its codec once."""

    def __init__(self, model: bytes) -> None:
        self.model = model
        self.built: PieceCodec | None = None

    def codec(self) -> PieceCodec:
        if self.built is None:
            self.built = PieceCodec(self.model)
        return self.built
