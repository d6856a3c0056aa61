"""Byte-level BPE vocabularies: reading them and splitting text into pieces.

A byte-level vocabulary file (JSON) names its symbols in a printable alphabet
that stands for the 256 bytes.  ``Vocabulary`` turns it into ids, byte strings
and ranked merges.  ``PieceWalk`` takes a text piece by piece, where a piece
can be tokenised without looking at its neighbours, and remembers the answer for
pieces seen before, so common words cost one lookup.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from typing import Any

import regex

#: Words, and pieces of text, remembered per worker process at most; about 150 bytes each.
REMEMBERED = 400_000

#: Signs that form a word of their own after a letter.
_SIGNS = ".,;:!?)"

#: White space followed by a space: here the run of white space crosses pieces.
_RUN = regex.compile(r"\s ")


def _printable_alphabet() -> dict[str, int]:
    """The printable character of each byte: itself where Latin-1 prints it, else
    the next unused character from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache
def split_pattern() -> regex.Pattern:
    """The pattern that cuts text into words before merging.

    Letters and numbers are those of the interpreter's Unicode tables.  The
    ``regex`` module knows later scripts too, which vocabularies of this kind
    treat as symbols, so characters that the interpreter calls unassigned are
    taken out of both classes.
    """
    known = regex.compile(r"[\p{L}\p{N}]")
    late = [c for c in range(0x110000) if unicodedata.category(chr(c)) == "Cn" and known.match(chr(c))]
    spans: list[list[int]] = []
    for c in late:
        if spans and spans[-1][1] == c - 1:
            spans[-1][1] = c
        else:
            spans.append([c, c])
    less = "--[" + "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in spans) + "]" if spans else ""
    letter, number = rf"[\p{{L}}{less}]", rf"[\p{{N}}{less}]"
    other = rf"(?:(?!{letter}|{number})\S)"
    return regex.compile(
        rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{other}+|\s+(?!\S)|\s+"
    )


class Vocabulary:
    """Ids, byte strings and merges of a byte-level BPE vocabulary file.

    ``merges[(left, right)]`` is ``(rank, merged id)``; ``parts[id]`` the pair a
    merged symbol comes from; ``specials`` maps the text of each added token to
    its id.  Files with options that change how text is cut or merged are
    refused rather than tokenised differently.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, cut = spec["model"], spec.get("pre_tokenizer") or {}
        odd = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges") if model.get(k)]
        if spec.get("normalizer") or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or odd:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        alphabet = _printable_alphabet()
        ids = model["vocab"]
        self.text = {i: bytes(alphabet[c] for c in symbol) for symbol, i in ids.items()}
        self.byte_ids = [0] * 256
        for i, raw in self.text.items():
            if len(raw) == 1:
                self.byte_ids[raw[0]] = i
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merged = ids[left + right]
            if merged in self.parts:
                raise ValueError(f"{path}: two merges make {left + right!r}")
            self.merges[ids[left], ids[right]] = (rank, merged)
            self.parts[merged] = (ids[left], ids[right])
        self.specials: dict[str, int] = {}
        for token in spec.get("added_tokens") or []:
            if any(token.get(k) for k in ("single_word", "lstrip", "rstrip")):
                raise ValueError(f"{path}: {token['content']!r} has matching options that are not supported")
            self.specials[token["content"]] = token["id"]
            self.text[token["id"]] = token["content"].encode()


class _Remembered(dict):
    """``compute`` with its answers for short keys kept, up to a fixed number.

    When half of that is reached, the answers step back, and only those that are
    asked for again come forward; so frequent keys stay and rare ones go.
    """

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, key: str):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
            if len(key) >= 64:
                return value
        if len(self) >= REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class PieceWalk:
    """Goes through texts piece by piece: ``of_word`` gives the value of one word,
    ``combine`` that of several in order.

    Cutting at single spaces is exact: no word reaches over one, and a text with
    a run of white space that does is split as a whole.
    """

    def __init__(self, of_word: Callable[[bytes], Any], combine: Callable, specials: dict[str, int]) -> None:
        self.of_word = of_word
        self.words = _Remembered(lambda word: of_word(word.encode()))
        self.spaced = _Remembered(lambda piece: self._value(" " + piece))
        self.combine, self.split = combine, split_pattern().findall
        longest_first = sorted(specials, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if specials else None

    def _value(self, text: str):
        letters = text.rstrip(_SIGNS)
        if letters[:1] == " " and letters[1:].isalpha():
            if letters == text:
                return self.of_word(text.encode())  # remembered as a piece already
            return self.combine([self.spaced[letters[1:]], self.words[text[len(letters):]]])
        return self.combine(map(self.words.__getitem__, self.split(text)))

    def segments(self, text: str) -> list[str]:
        """Plain text at even places, the added tokens between them at odd ones."""
        return self.special.split(text) if self.special else [text]

    def of(self, text: str):
        """The value of a plain text."""
        if _RUN.search(text):
            return self._value(text)
        first, *rest = text.split(" ")
        return self.combine([self._value(first) if first else self.combine([]), *map(self.spaced.__getitem__, rest)])
