"""Finding passages of test sets in documents, by Wu-Manber search.

Every window of ten consecutive words of a test item is a search string.  The
search looks at blocks of a few bytes, one string length ahead.  A table says how
far each block lies from the end of any string, so most of a text is skipped in
long steps; a block at a string's end leads to the bucket of strings with that
ending, which are then compared directly.

Words are compared lower-cased and joined by single spaces, with a space at each
end, so a match always covers whole words.

Spark cuts the test items into windows and stores them in blocks of bounded size.  The
driver and the workers hold one block at a time, however large the test set is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.workspace import stage_table

#: Bytes of search strings that are searched for at once (about 200,000 windows of ten
#: words); a larger test set takes a pass over the texts for each block of this size.
BLOCK_BYTES = 1 << 24
#: Neighbouring windows of an item that stay in one block, where they share table entries.
_TOGETHER = 256

_WORD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode().translate(_WORD).split()


class _Group:
    """Search strings of similar length with their shift table and buckets."""

    def __init__(self, strings: dict[bytes, list]) -> None:
        self.reach = min(map(len, strings))
        self.block = max(1, min(8, self.reach // 2))
        self.skip = self.reach - self.block + 1
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[bytes, list] = defaultdict(list)
        for string, items in strings.items():
            for end in range(self.block, self.reach + 1):
                block = string[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.skip), self.reach - end)
            self.buckets[string[self.reach - self.block : self.reach]].append((string, items))

    def matches(self, text: bytes) -> Iterator[tuple[int, bytes, list]]:
        """The start, string and items of every occurrence."""
        shift_of, skip, block, end, n = self.shift.get, self.skip, self.block, self.reach, len(text)
        while end <= n:
            suffix = text[end - block : end]
            shift = shift_of(suffix, skip)
            if not shift:
                start = end - self.reach
                for string, items in self.buckets[suffix]:
                    if text.startswith(string, start):
                        yield start, string, items
                shift = 1
            end += shift


class Searcher:
    """Searches texts for strings given as ``(words, window length, item)``."""

    def __init__(self, windows: Iterable[tuple[bytes, bool, object]]) -> None:
        found: dict[int, dict[bytes, list]] = defaultdict(lambda: defaultdict(list))
        for string, full, item in windows:
            # Short items would shorten every step, so they are searched for apart.
            items = found[0 if full else len(string).bit_length()][string]
            if item not in items:
                items.append(item)
        self.groups = [_Group(dict(strings)) for strings in found.values()]

    def search(self, text: str | None) -> tuple[list[int], list]:
        """The places of the words inside any occurrence, and the items that occur."""
        joined = b" " + b" ".join(words_of(text)) + b" "
        hits = [hit for group in self.groups for hit in group.matches(joined)]
        if not hits:
            return [], []
        spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        inside = np.zeros(len(spaces), bool)
        for start, string, _ in hits:
            first = int(np.searchsorted(spaces, start))
            inside[first : first + string.count(b" ") - 1] = True
        items = dict.fromkeys(item for *_, found in hits for item in found if item is not None)
        return np.flatnonzero(inside).tolist(), list(items)


def _windows(items: Iterable, window: int) -> Iterator[tuple[bytes, bool, object]]:
    for item, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - window + 1) if words else 0):
            yield b" " + b" ".join(words[k : k + window]) + b" ", len(words) >= window, item


def _stored_windows(tests: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """``string, full, item, place``: every window of the test items, stored.  Windows of
    one ``place`` are neighbours."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*(column.to_pylist() for column in batch.columns)):
                found, place = _windows([(item, text)], window), 0
                while part := list(islice(found, _TOGETHER)):
                    strings, full, items = zip(*part)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(strings, pa.binary()), pa.array(full), pa.array(items, pa.string()), pa.array([place] * len(part), pa.int32())],
                        names=["string", "full", "item", "place"],
                    )
                    place += 1

    rows = tests.select(F.col(item_col).cast("string"), F.col(text_col))
    return stage_table(rows.mapInArrow(cut, "string binary, full boolean, item string, place int"), "test-windows")


def _search(searcher: Broadcast) -> Callable[[Column], Column]:
    @F.pandas_udf("n_words int, hit_words array<int>, items array<string>")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = [(len(words_of(text)), *searcher.value.search(text)) for text in texts]
        return pd.DataFrame(rows, columns=["n_words", "hit_words", "items"])

    return search


def mark_test_passages(
    docs: DataFrame, tests: DataFrame, found: str, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    window: int = 10, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with a new column ``found``: a struct of ``n_words, hit_words, items`` as
    ``find_test_passages`` gives them.

    A test set of one block is searched for as the texts are read.  A larger one takes a
    pass for each block; what a pass finds is stored by the text's digest, and all finds
    are joined to the texts at the end.  Both ways give the same result.
    """
    sc = docs.sparkSession.sparkContext
    windows = _stored_windows(tests, item_col, item_text_col, window)
    blocks = max(1, -(-(windows.agg(F.sum(F.octet_length("string"))).first()[0] or 0) // block_bytes))
    block_of = F.pmod(F.xxhash64("item", "place"), F.lit(blocks))
    block = lambda k: sc.broadcast(Searcher(windows.where(block_of == k).select("string", "full", "item").toLocalIterator()))
    text = F.coalesce(F.col(text_col), F.lit(""))
    if blocks == 1:
        return docs.withColumn(found, _search(block(0))(text))
    digest, hits = F.sha2(text.cast("binary"), 256), []
    for k in range(blocks):
        searcher = block(k)
        each = docs.select(digest.alias("digest"), _search(searcher)(text).alias("r")).where(F.size("r.hit_words") > 0)
        hits.append(stage_table(each.select("digest", "r.hit_words", "r.items").dropDuplicates(["digest"]), "test-passages"))
        searcher.destroy()
    every = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name))))
    merged = reduce(DataFrame.union, hits).groupBy("digest").agg(every("hit_words").alias("hit_words"), every("items").alias("items"))
    none = _search(sc.broadcast(Searcher([])))(text)  # counts the words
    joined = docs.select(F.struct("*").alias("doc"), digest.alias("digest"), none.alias("none")).join(merged, "digest", "left")
    return joined.select("doc.*", F.struct(
        "none.n_words", F.coalesce("hit_words", "none.hit_words").alias("hit_words"), F.coalesce("items", "none.items").alias("items")
    ).alias(found))


def find_test_passages(
    docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = 10, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``id_col, n_words, hit_words, items`` for every row of ``docs``.

    ``hit_words`` lists the places (from 0) of words inside an occurrence of any
    window of ``window`` item words; an item with fewer words is one window, one
    without words none.  ``items`` lists the ids, as strings, of the items with an
    occurrence.  An item without an id marks words but is not listed.  Null texts
    have no words.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = mark_test_passages(texts, tests, "found", "text", item_col, item_text_col, window, block_bytes)
    return marked.select(F.col("id").alias(id_col), "found.*")
