"""Grouping the spelling variants of words: which words are one edit apart.

Every word has a prefix, its three rarest pairs of neighbouring letters, and two of
those that do not overlap as pivots, chosen by dynamic programming for the fewest
words that share them.  One edit spoils one pivot at most.  So of two words one edit
apart, the one whose prefix ends sooner has a pivot in the prefix of the other, moved
by one place at most.

There are few pairs of letters but many words, so an index entry also names the half
of the word that the edit left alone.  What the index finds is compared letter by
letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.workspace import stage_table

#: The letters of words: 26, and 64 with or as accents; so there are 8,100 pairs at most.
LETTERS = "a-z\\u00C0-\\u00FF"


def _small(word: Column) -> Column:
    """The word with A-Z in small letters; accented letters stay as they are."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, capitals, capitals.lower()))


def word_occurrences(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of Latin letters in ``text``, in small letters."""
    runs = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit("[A-Za-z\\u00C0-\\u00FF]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", _small(F.col("word")))


def _pivots(prefix: list[tuple[int, int]]) -> list[int]:
    """The places of the two pairs, in order of place, that do not overlap and together
    stand in the fewest words.  ``prefix`` holds the place and frequency of pairs."""
    best = cheapest = None
    waiting: list[tuple[int, int]] = []  # pairs so close to this one that they may overlap
    for at, n in prefix:
        while waiting and waiting[0][0] <= at - 2:
            before = waiting.pop(0)
            if cheapest is None or before[1] < cheapest[1]:
                cheapest = before
        if cheapest and (best is None or cheapest[1] + n < best[0]):
            best = (cheapest[1] + n, [cheapest[0], at])
        waiting.append((at, n))
    return best[1]


def _entries(word: str, ranks: dict[str, tuple[int, int]]) -> Iterator[tuple[str, int | None, bool, int]]:
    """The index entries of a word, 16 at most: key, place of the pair (none if it stands
    in several), whether it is a pivot, and the rank of the pair that ends the prefix.
    ``ranks`` gives the rank, rarest first, and frequency of each pair."""
    length = len(word)
    pairs = [ranks[word[i:i + 2]] for i in range(length - 1)]
    last = sorted(pairs)[2][0]
    prefix = [(i, n) for i, (rank, n) in enumerate(pairs) if rank <= last]
    half = length // 2
    for i in _pivots(prefix):
        pair = word[i:i + 2]
        yield f"<{pair}{word[:half]}", i, True, last
        yield f">{pair}{word[half:]}", i, True, last
    places: dict[str, int | None] = {}
    for i, _ in prefix:
        pair = word[i:i + 2]
        places[pair] = None if pair in places else i
    # The other word may be a letter shorter or longer, and so may its halves.
    starts = {other // 2 for other in (length - 1, length, length + 1)}
    ends = {other - other // 2 for other in (length - 1, length, length + 1)}
    for pair, i in places.items():
        for n in starts:
            yield f"<{pair}{word[:n]}", i, False, last
        for n in ends:
            yield f">{pair}{word[length - n:]}", i, False, last


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for every two words that one inserted, deleted or
    replaced letter turns into each other, both ways round.  ``words`` holds distinct
    words of at least four of ``LETTERS``, with a number ``n`` that is passed on."""
    pair = F.explode(F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2))))
    counted = words.select(pair.alias("pair")).groupBy("pair").count().orderBy("count", "pair").collect()
    shared = words.sparkSession.sparkContext.broadcast({pair: (rank, n) for rank, (pair, n) in enumerate(counted)})

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 20_000) for i in range(0, batch.num_rows, 20_000)):
                keys, places, pivots, ends, rows = [], [], [], [], []
                for row, word in enumerate(part.column("word").to_pylist()):
                    for key, at, pivot, last in _entries(word, shared.value):
                        keys.append(key)
                        places.append(at)
                        pivots.append(pivot)
                        ends.append(last)
                        rows.append(row)
                own = part.take(pa.array(rows, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.string()), pa.array(places, pa.int32()), pa.array(pivots, pa.bool_()), pa.array(ends, pa.int32()), *own.columns],
                    ["key", "at", "pivot", "last", "word", "n"],
                )

    schema = "key string, at int, pivot boolean, last int, word string, n long"
    entries = stage_table(words.select("word", "n").mapInArrow(index, schema), "word-index")
    pivots = entries.where("pivot").drop("pivot")
    others = entries.where("NOT pivot").select("key", F.col("at").alias("near_at"), F.col("last").alias("near_last"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = pivots.join(others, "key").where(
        (F.col("last") <= F.col("near_last")) & (F.abs(F.length("word") - F.length("near")) <= 1)
        & (F.col("near_at").isNull() | (F.abs(F.col("at") - F.col("near_at")) <= 1)) & (F.levenshtein("word", "near", 1) == 1)
    ).select("word", "n", "near", "near_n")
    return found.union(found.select("near", "near_n", "word", "n")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following the forms from each word ends.  Each round
    doubles the steps taken; forms only lead to more frequent words, so they end."""
    ways = stage_table(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stage_table(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if not longer.where("moved").limit(1).count():
            return longer.select("word", "root")
        ways = longer.select("word", "root")


def spelling_variants(occurrences: DataFrame, least_letters: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """Every word with the more frequent one that it is probably a variant of.

    ``occurrences`` has a row per occurrence in ``word``.  Words of ``LETTERS`` only, with
    at least ``least_letters`` (four or more) and ``least`` occurrences, count.  The form of
    a word is its most frequent near word (ties: the first in code-point order) if that
    occurs ``ratio`` times as often, else null; the root is the last of the forms that
    follow from a word, or the word itself.  Returns ``word, form, root, n, n_near, form_n``.
    """
    counted = occurrences.where((F.length("word") >= least_letters) & F.col("word").rlike(f"^[{LETTERS}]+$"))
    words = stage_table(counted.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least), "words")
    near = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    form_n = -F.col("best.less")
    is_form = form_n >= F.col("n") * ratio
    linked = stage_table(near.select(
        "word", "n_near", F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, form_n).alias("form_n")
    ), "word-forms")
    return words.join(linked, "word", "left").join(_roots(linked.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"
    )
