"""Rules that decide which documents are worth keeping, in DataFrame expressions.

Base rules count what marks junk: too few words, or too many that repeat.  Then
every document is held against text that is known to be good.  Words and word
pairs fall into a fixed number of hash buckets; the buckets' shares in trusted
documents, against those in the whole corpus, give each bucket a weight (the log
of their ratio).  A document's score is the mean weight of its words and pairs, so
length does not matter.  The threshold is the score that best parts the documents
labelled good from those labelled bad.  Trusted documents score higher on weights
that they took part in, so for this each is scored on the other ones.  No document is drawn by chance: equal texts
always get equal verdicts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.expressions import SPACES, let, lines, words
from sluice.workspace import stage_table

#: Hash buckets of words and word pairs.
BUCKETS = 10_000
#: The lowest mean log-ratio of a document that is kept, where no labels tell good from bad.
LEAST_RATIO = -0.05
#: Parts of the trusted documents; a text is scored without its own part.
PARTS = 5
#: Thresholds are tried at this distance.
RATIO_STEP = 0.001

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8


def word_hashes(parts: Column) -> Column:
    """A hash for each word; words are compared by these from here on."""
    return F.transform(parts, lambda w: F.xxhash64(w))


def repeated_words(hashes: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many of the words lie in a run of ``window`` words that the list holds
    twice or more, the first time included."""
    n = F.size(hashes)
    places = F.sequence(F.lit(0), n - window)
    runs = F.transform(places, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(window))))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda o: F.filter(o, lambda x, k: (
            F.coalesce(F.get(o, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(o, k + 1)["h"] == x["h"], F.lit(False))
        )))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda i, k: F.least(F.coalesce(F.get(s, k + 1) - i, F.lit(window)), F.lit(window))),
            F.lit(0), lambda total, more: total + more,
        ))

    found = let(runs, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(n <= window, 0).otherwise(found).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    worded = F.filter(lines(text), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return let(worded, lambda w: F.size(w) - F.size(F.array_distinct(w))).cast("long")


def _buckets(hashes: Column) -> Column:
    """The bucket of every word and of every pair of neighbouring words."""
    return F.concat(
        F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")),
        F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))),
            lambda h, i: F.pmod(F.xxhash64(h, F.get(hashes, i + 1)), F.lit(BUCKETS)).cast("int"),
        ),
    )


def _part(text: Column, parts: int) -> Column:
    """The part that a text belongs to; equal texts share one."""
    return F.pmod(F.xxhash64(text), F.lit(parts)).cast("int")


def bucket_weights(
    docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", parts: int = 1
) -> np.ndarray:
    """The log-ratio of each bucket's share in trusted documents to that in all.

    ``trusted`` lists ids of good documents, which all make the target.  All of
    ``docs`` is counted for the other side.  Row ``p`` of the result leaves part ``p`` of the trusted texts
    out; a single part leaves out none.  Only one count for each bucket and part
    reaches the driver.
    """
    chosen = trusted.select(F.col(id_col).alias("id")).where("id is not null").distinct().withColumn("good", F.lit(1))
    # Trusted ids grow with the corpus, so this is a merge join at every size.
    counts = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen.hint("merge"), "id", "left")
        .select(F.when(F.col("good") == 1, _part(F.col("text"), parts)).alias("part"), word_hashes(words(F.col("text"))).alias("hashes"))
        .select("part", F.explode(_buckets(F.col("hashes"))).alias("bucket"))
        .groupBy("bucket", "part").count()
    ).collect()
    every, good = np.ones(BUCKETS), np.zeros((parts, BUCKETS))
    for row in counts:
        every[row["bucket"]] += row["count"]
        if row["part"] is not None:
            good[row["part"], row["bucket"]] += row["count"]
    target = 1 + (good.sum(0) - good if parts > 1 else good)  # one more of each, so that no share is zero
    return np.log(target / target.sum(1, keepdims=True)) - np.log(every / every.sum())


def dividing_ratio(counts: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> float:
    """The least ratio that gives the fewest labelled documents a wrong verdict.

    ``counts`` comes from ``rule_counts``; what fails the base rules has no say.
    ``labels`` has ``quality`` 1 for good and 0 for bad documents.  Of equally good
    thresholds, the middle of the lowest stretch is taken.  Without both good and
    bad documents it is ``LEAST_RATIO``.
    """
    marks = labels.select(F.col(id_col), "quality").where("quality in (0, 1)").distinct()
    steps = (
        counts.where("not base_failed").join(marks, id_col)
        .groupBy(F.floor(F.col("ratio") / RATIO_STEP).cast("long").alias("step"))
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    ).orderBy("step").collect()
    good, bad = (np.array([row[name] for row in steps], dtype=np.int64) for name in ("good", "bad"))
    if not good.sum() or not bad.sum():
        return LEAST_RATIO
    # Entry k: the documents below the k-th step go.
    wrong = np.append(0, good.cumsum()) + bad.sum() - np.append(0, bad.cumsum())
    k = int(wrong.argmin())
    at = [row["step"] for row in steps]
    below, above = at[max(k - 1, 0)] + (k > 0), at[k] if k < len(at) else at[-1] + 1
    return (below + above) / 2 * RATIO_STEP


def rule_counts(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What ``apply_rules`` returns, but for the verdict."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select("id", "text", words(F.col("text")).alias("words"))
    rows = rows.select(
        "id", "text", (_part(F.col("text"), len(weights)) * BUCKETS).alias("from"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"), word_hashes(F.col("words")).alias("hashes")
    )
    table = F.lit(weights.ravel())
    mean = let(_buckets(F.col("hashes")), lambda b: (
        F.aggregate(b, F.lit(0.0), lambda total, k: total + F.get(table, k + F.col("from"))) / F.greatest(F.size(b), F.lit(1))
    ))
    counted = rows.select(
        F.col("id").alias(id_col), F.size("hashes").cast("long").alias("n_words"), "word_chars",
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"), repeated_words(F.col("hashes")).alias("n_repeat_words"), mean.alias("ratio"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def apply_rules(
    docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text", labels: DataFrame | None = None
) -> DataFrame:
    """The counts and verdict of every row of ``docs``.

    ``id_col, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, ratio, kept``.  A null text has no words, ``ratio`` 0, and fails
    the base rules, as every text of fewer than 20 words does.  ``labels`` set the
    least ratio (see ``dividing_ratio``).  Other columns are ignored.
    """
    counts, least = rule_counts(docs, weights, id_col, text_col), LEAST_RATIO
    if labels is not None:
        counts = stage_table(counts, "rule-counts")
        least = dividing_ratio(counts, labels, id_col)
    return counts.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least))
