"""Near duplicates, repeated passages and lines against brute force on small rows."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from sluice.llm.line_dedup import remove_near_lines, within_edits
from sluice.llm.links import components
from sluice.llm.passages import remove_repeated_passages
from sluice.llm.simhash import fingerprint, near_duplicates, near_pairs
from sluice.operators.links import _onto_smallest


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def _docs(spark, texts, ids=None):
    """Rows with a column whose name the operators use themselves."""
    rows = list(zip(ids or range(len(texts)), texts, ["x"] * len(texts)))
    return spark.createDataFrame(rows, "doc_id long, text string, place string")


def test_near_pairs_are_complete(spark):
    draw = random.Random(3)
    values = [draw.getrandbits(64) - (1 << 63) for _ in range(40)]
    for v in values[:20]:
        for bits in range(5):
            near = v
            for b in draw.sample(range(63), bits):
                near ^= 1 << b
            values.append(near)
    values = sorted(set(values))
    expected = {(a, b) for a, b in combinations(values, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    for indexed in (3, 4, 5):
        found = near_pairs(spark.createDataFrame([(v,) for v in values], "fp long"), indexed=indexed)
        assert {tuple(r) for r in found.collect()} == expected


def test_components_of_chains_stars_and_repeats(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, x) for x in range(101, 120)] + [(101, 100), (7, 7), (200, 200), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)}


def test_copies_share_a_component_and_texts_without_words_too(spark):
    text = " ".join(f"w{i}" for i in range(200))
    texts = [None, text, text, "", " \n", text.upper(), "other words here entirely"]
    rows = {r.doc_id: r for r in near_duplicates(_docs(spark, texts)).collect()}
    assert [rows[i].component_id for i in range(7)] == [0, 1, 1, 0, 0, 1, 6]
    assert rows[0].fingerprint == "0" * 16 and rows[1].fingerprint == f"{fingerprint(text) % 2**64:016x}"
    assert near_duplicates(_docs(spark, texts).limit(0)).count() == 0


def test_passages_equal_brute_force(spark):
    draw, window = random.Random(5), 6
    shared = [[draw.choice("abcdefgh") for _ in range(12)] for _ in range(4)]
    texts = [" ".join(w for _ in range(4) for w in draw.choice(shared)[draw.randrange(4):] + [str(draw.random())]) for _ in range(25)]
    texts += [texts[3], texts[3], None, "", "a b", " ".join(["same"] * 40), " ".join(["same"] * 30)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[k : k + window]) for k in range(len(words) - window + 1)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(window)}
        seen.update(windows)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = remove_repeated_passages(_docs(spark, texts), window=window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected
    assert remove_repeated_passages(_docs(spark, texts).limit(0)).count() == 0


def test_edit_distance_in_a_band(spark):
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abé", k=draw.randrange(8)))
    pairs = [(word(), word()) for _ in range(1500)]
    df = spark.createDataFrame(pairs, "a string, b string")
    for edits in (1, 2, 3):
        found = df.select("a", "b", within_edits(F.col("a"), F.col("b"), edits).alias("near")).collect()
        assert all(r.near == (_edits(r.a, r.b) <= edits) for r in found)


def test_lines_equal_brute_force(spark):
    draw = random.Random(9)
    base = ["".join(draw.choices("abc é", k=draw.randrange(8, 20))) for _ in range(12)]

    def change(line: str) -> str:
        for _ in range(draw.randrange(4)):
            k = draw.randrange(len(line))
            line = line[:k] + draw.choice(["", "x", "yz"]) + line[k + draw.randrange(2):]
        return line

    texts = ["\n".join(change(draw.choice(base)) for _ in range(6)) for _ in range(25)] + [None, "", "\n\n", "short\nshort", " \n \nshore\nshort"]
    earlier, expected = [], {}
    for i, text in enumerate(texts):
        kept, all_lines = [], (text or "").split("\n")
        for line in all_lines:
            near = lambda other: line == other or min(len(line), len(other)) >= 8 and _edits(line, other) <= 2
            if not line.strip() or not any(map(near, earlier)):
                kept.append(line)
            earlier.append(line)
        expected[i] = (len(all_lines), len(all_lines) - len(kept), "\n".join(kept))
    found = remove_near_lines(_docs(spark, texts), least_chars=8).collect()
    assert {r.doc_id: (r.n_lines, r.n_removed, r.kept) for r in found} == expected
    assert remove_near_lines(_docs(spark, texts).limit(0)).count() == 0


def _plan(df):
    """The plan as it ran."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_links_are_never_broadcast(spark):
    """The driver would hold each broadcast table, however many links there are."""
    links = spark.range(50).selectExpr("id AS u", "id + 1 AS v")
    assert "SortMergeJoin" in (plan := _plan(_onto_smallest(links))) and "Broadcast" not in plan


def test_fingerprints_are_never_broadcast(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "concat('text number ', id % 20) AS text")
    assert "SortMergeJoin" in (plan := _plan(near_duplicates(docs))) and "Broadcast" not in plan
