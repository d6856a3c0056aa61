"""Near words and their groups against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sluice.llm.spelling import spelling_variants, word_occurrences

SCHEMA = "doc_id long, text string, word string, n int"


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _by_hand(texts, least_letters=5, least=3):
    small = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(small)))
    counts = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for w, close in near.items():
        best = min(close, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w], root(w), n, len(near[w]), form[w] and counts[form[w]]) for w, n in counts.items())


@pytest.mark.parametrize("letters,size", [("ab", 5), ("abcÉé", 6), ("abcdefgh", 7)])
def test_equals_a_comparison_of_all_words(spark, letters, size):
    """Words over few letters are close together, with repeated pairs and long chains."""
    draw = random.Random(size)
    words = ["".join(draw.choices(letters, k=draw.randrange(3, size + 3))) for _ in range(300)]
    words += [w[:i] + w[i + 1:] for w in words[:100] for i in [draw.randrange(len(w))]]
    texts = [" ".join(w.title() if draw.random() < 0.1 else w for w in draw.choices(words, weights=range(1, 401), k=40)) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    want = _by_hand(texts)
    assert any(form for _, form, *_ in want)
    key = lambda row: row[0]
    assert sorted(map(tuple, spelling_variants(word_occurrences(docs)).collect()), key=key) == want


def test_odd_rows(spark):
    long = "a" * 3000
    texts = [None, "", "1 2 3", "Straße straße STRAßE straße, straßen", "École École École école", f"{long} {long}b {long} {long} {long}b {long}b"]
    docs = spark.createDataFrame([(None, t, None, None) for t in texts], SCHEMA)
    assert sorted(map(tuple, spelling_variants(word_occurrences(docs)).collect())) == _by_hand(texts)
    assert spelling_variants(word_occurrences(docs.limit(0))).collect() == []
    strange = spark.createDataFrame([("日本語日本",), ("word5",), (None,)] * 3, "word string")
    assert spelling_variants(strange).collect() == []
