"""Phrases against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import collocations as C

SCHEMA = "doc_id long, lang string, text string, phrase string"


def _by_hand(rows, longest, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    lower = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    for _, lang, text, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        within = lambda p, q: len(p) < len(q) and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        scored = []
        for p, a in often.items():
            if any(within(p, q) and b >= a for q, b in often.items()):
                continue
            score, _, l, r = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


def _rows(seed, n):
    draw = random.Random(seed)
    parts = ["New York", "new york city", "of the", "the", "A", "b\t", "c.", "d,e", "\n", "\r\n", "é", "É", "in a", "x" * 300, "one two three four five six"]
    rows = [(i, draw.choice(["en", "en", "fr", None]), "  ".join(draw.choices(parts, k=draw.randrange(60))), "clash") for i in range(n)]
    return [*rows, (n, "en", None, None), (n + 1, "xx", "", None), (None, "en", ". , !", None), *rows[:5]]


@pytest.mark.parametrize("hot_share,batch", [(1000, "10000"), (10**9, "7"), (1, "7")])
def test_equals_a_count_of_every_phrase(spark, monkeypatch, hot_share, batch):
    monkeypatch.setattr(C, "HOT_SHARE", hot_share)
    rows = _rows(1, 120)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
        got = sorted(map(tuple, C.collocations(docs, least=8, top=30).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = _by_hand(rows, 5, 8, 30)
    assert len(want) > 40
    assert got == want


def test_more_bundles_hold_the_same_counts():
    texts = pa.array(["a b a c. a b", "b a", "", "a"])
    every_bit = np.full((1 << C.MAP_POWER) // 8, 255, "uint8")

    def counted(n_words):
        bundles = C._count_stripes("en", texts, 1, n_words, every_bit, {("en", "a")})
        merged = C._merge(pa.Table.from_batches([bundles]))
        return sorted((r["phrase"], r["word"], r["n"]) for r in C._frequent(merged, 1).to_pylist())

    assert counted(0) == counted(10**13) == [("a", "b", 2), ("a", "c", 1), ("b", "a", 2)]


def test_a_full_bit_map_changes_nothing(spark, monkeypatch):
    rows = _rows(2, 60)
    docs = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(C, "_bit_map", lambda found: np.full((1 << C.MAP_POWER) // 8, 255, "uint8"))
    assert sorted(map(tuple, C.collocations(docs, least=8).collect())) == _by_hand(rows, 5, 8, 2000)


def test_scores_are_exact_past_64_bits(spark, monkeypatch):
    n, a, l, r = 9 * 10**15 + 7, 10**12 + 1, 10**12 + 3, 10**12 + 9
    phrases = spark.createDataFrame([("en", "a b", 2, a), ("en", "a", 1, l), ("en", "b", 1, r)], "lang string, phrase string, length int, n long")
    sizes = spark.createDataFrame([("en", n)], "lang string, n_words long")
    monkeypatch.setattr(C, "frequent_phrases", lambda *_: (phrases, sizes))
    assert [row.score for row in C.collocations(phrases).collect()] == [1000 * a * n // (l * r)]


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame(_rows(3, 5), SCHEMA)
    assert C.collocations(docs.limit(0)).collect() == []
    assert C.collocations(docs.where("text IS NULL")).collect() == []
    assert C.collocations(docs, least=10**6).collect() == []
