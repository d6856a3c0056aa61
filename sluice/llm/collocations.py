"""Mining phrases whose words stand together more often than chance has it.

The counts are kept as stripes.  The stripe of a phrase is a counter of the words
that follow it; the stripe of the empty phrase counts all words.  Each task counts
the stripes of its own texts, and stripes of the same phrase are merged element by
element after a shuffle.  One table of stripes then holds how often a phrase goes on
in which way, how often each of its parts occurs, and the most frequent phrase that
holds it.

Phrases grow a word per level, and only from phrases that are frequent themselves,
since no phrase is more frequent than its parts.  Tasks learn of these from a bit map
of fixed size.  It can name a phrase too many, which then falls at the next count,
but never one too few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_intdigest

from sluice.workspace import stage_table

#: The bit map has two to this power bits (16 MiB), however many phrases there are.
MAP_POWER = 27
#: Stripes travel in bundles of about this many words, so that neither many short
#: stripes nor a few long ones burden a task.
BUNDLE_WORDS, LEAST_BUNDLES = 2_000_000, 1024
#: A phrase that makes up a thousandth of all words has its stripe dealt over many
#: bundles by the following word; there are a thousand such phrases at most.
PARTS, HOT_SHARE = 64, 1000

_BUNDLE = "lang string, bundle long, phrases string, sizes binary, words string, counts binary"
_COUNTED = "lang string, phrase string, word string, n long, place long"
_STEP, _ALL = 0x9E3779B97F4A7C15, (1 << 64) - 1
_END = "\n"  # between the pieces of a text; no word holds one


def _place(lang: str, words: list[str]) -> int:
    """The bit that stands for a phrase."""
    h = xxh64_intdigest(lang)
    for word in words:
        h = (h * _STEP + xxh64_intdigest(word)) & _ALL
    return h >> (64 - MAP_POWER)


def _word_codes(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All words of the texts as places in a dictionary, with ``_END`` after each piece."""
    cut = pc.replace_substring_regex(pc.ascii_lower(texts), "[.,;:!?\n-\r]", f" {_END} ")
    ended = pc.binary_join_element_wise(pc.replace_substring(cut, "\t", " "), _END, " ")
    words = pc.split_pattern(ended, " ").flatten()
    coded = words.filter(pc.not_equal(words, "")).dictionary_encode()
    return coded.indices.to_numpy().astype("int64"), coded.dictionary


def _count_stripes(
    lang: str, texts: pa.Array, length: int, n_words: int, frequent: np.ndarray | None, hot: set
) -> pa.RecordBatch:
    """The stripes of all phrases of ``length`` words in some texts of one language.
    ``n_words`` is the number of words in all texts, as far as it is known."""
    codes, names = _word_codes(texts)
    hashes = np.array([xxh64_intdigest(w) for w in names.to_pylist()], "uint64")
    end = names.index(_END).as_py()
    codes = np.append(codes, np.full(length, end, "int64"))
    inside = codes != end
    if length:
        # A phrase and its following word are worth counting if the phrases that
        # leave out the last or the first of these words are both frequent.
        spots = len(codes) - length
        h = np.full(spots + 1, xxh64_intdigest(lang), "uint64")
        whole = np.ones(spots + 1, bool)
        for k in range(length):
            h = h * np.uint64(_STEP) + hashes[codes[k:k + spots + 1]]
            whole &= inside[k:k + spots + 1]
        place = h >> np.uint64(64 - MAP_POWER)
        whole &= (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype("uint8")) & 1 == 1
        at = np.flatnonzero(whole[:-1] & whole[1:])
    else:
        at = np.flatnonzero(inside)
    phrase, first = np.zeros(len(at), "int64"), at[:1]
    for k in range(length):
        _, first, phrase = np.unique(phrase * len(names) + codes[at + k], return_index=True, return_inverse=True)
    pairs, counts = np.unique(phrase * len(names) + codes[at + length], return_counts=True)
    phrase, word = np.divmod(pairs, len(names))
    if length:
        parts = [names.take(pa.array(codes[at[first] + k])) for k in range(length)]
        phrases = pc.binary_join_element_wise(*parts, " ")
        is_hot = np.array([(lang, p) in hot for p in phrases.to_pylist()], bool)
    else:
        phrases, is_hot = pa.array([""]), np.array([True])
    # Very large inputs deal out all stripes, so that no part outgrows a bundle.
    spread = 1 + n_words // HOT_SHARE // BUNDLE_WORDS
    part = hashes[word] % np.where(is_hot[phrase], PARTS * spread, spread).astype("uint64")
    own = np.array([xxh64_intdigest(p) for p in phrases.to_pylist()], "uint64")
    bundles = max(LEAST_BUNDLES, n_words // BUNDLE_WORDS)
    bundle = ((own[phrase] + part * np.uint64(_STEP)) % np.uint64(bundles)).astype("int64")
    order = np.lexsort((phrase, bundle))
    bundle, phrase, word, counts = bundle[order], phrase[order], word[order], counts[order]
    heads = _heads(bundle)
    return _bundled(pa.array([lang] * len(heads), pa.string()), bundle[heads], bundle, phrase, phrases, names.take(pa.array(word)), counts)


def _heads(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of keys begins in sorted rows."""
    changes = np.zeros(max(len(keys[0]) - 1, 0), bool)
    for key in keys:
        changes |= np.diff(key) != 0
    return np.flatnonzero(np.r_[np.ones(min(len(keys[0]), 1), bool), changes])


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary rows of 64-bit integers; row i holds those from ``bounds[i]`` on."""
    buffers = [None, pa.py_buffer((bounds * 8).astype("int32")), pa.py_buffer(values.astype("<i8"))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _bundled(langs: pa.Array, bundles: np.ndarray, row: np.ndarray, phrase: np.ndarray, phrases: pa.Array, words: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    """Rows of bundles from flat words and counts, sorted by the ``row`` and ``phrase``
    they belong to.  A bundle lists its phrases, the size of each stripe, and all stripes."""
    stripes = _heads(row, phrase)
    sizes = np.diff(np.append(stripes, len(row)))
    rows, of_stripes = np.append(_heads(row), len(row)), np.append(_heads(row[stripes]), len(stripes))
    join = lambda values, bounds, mark: pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype("int32")), values), mark)
    return pa.RecordBatch.from_arrays(
        [langs, pa.array(bundles), join(phrases.take(pa.array(phrase[stripes])), of_stripes, _END), _packed(sizes, of_stripes),
         join(words, rows, " "), _packed(counts, rows)],
        ["lang", "bundle", "phrases", "sizes", "words", "counts"],
    )


def _merge(bundles: pa.Table) -> pa.RecordBatch:
    """Add up the stripes of each phrase in bundles of the same number, which stand next
    to each other."""
    lang, number, phrases, sizes, words, counts = (c.combine_chunks() for c in bundles.columns)
    changes = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(number[1:], number[:-1])).to_numpy(zero_copy_only=False)
    run = np.cumsum(np.r_[0, changes])
    heads = np.flatnonzero(np.r_[True, changes])
    numbers = lambda packed: np.frombuffer(b"".join(packed.to_pylist()), "<i8")
    stripes = pc.split_pattern(phrases, _END)
    named, followed = stripes.flatten().dictionary_encode(), pc.split_pattern(words, " ").flatten().dictionary_encode()
    of_stripe = np.repeat(run, pc.list_value_length(stripes).to_numpy()) * len(named.dictionary) + named.indices.to_numpy()
    size = len(followed.dictionary)
    pairs, at = np.unique(np.repeat(of_stripe, numbers(sizes)) * size + followed.indices.to_numpy(), return_inverse=True)
    sums = np.zeros(len(pairs), "int64")
    np.add.at(sums, at, numbers(counts))
    stripe, word = np.divmod(pairs, size)
    row, phrase = np.divmod(stripe, len(named.dictionary))
    return _bundled(lang.take(pa.array(heads)), number.take(pa.array(heads)).to_numpy(), row, phrase, named.dictionary, followed.dictionary.take(pa.array(word)), sums)


def _frequent(bundles: pa.RecordBatch, least: int) -> pa.RecordBatch:
    """A row for each word in the stripes that follows often enough, and one without
    a word that holds the sum of each stripe of the empty phrase."""
    rows = []
    for b in bundles.to_pylist():
        counts, sizes = np.frombuffer(b["counts"], "<i8"), np.frombuffer(b["sizes"], "<i8")
        phrases = b["phrases"].split(_END)
        if not phrases[0]:
            rows.append((b["lang"], "", None, int(counts.sum()), None))
        if (often := np.flatnonzero(counts >= least)).size:
            words = b["words"].split(" ")
            for i, k in zip(often, np.searchsorted(np.cumsum(sizes), often, side="right")):
                before = phrases[k].split(" ") if phrases[k] else []
                rows.append((b["lang"], phrases[k], words[i], int(counts[i]), _place(b["lang"], [*before, words[i]])))
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "phrase", "word", "n", "place"])


def _level(docs: DataFrame, length: int, least: int, n_words: int, frequent: np.ndarray | None, hot: set) -> DataFrame:
    """The frequent words after each phrase of ``length`` words."""
    shared = docs.sparkSession.sparkContext.broadcast((n_words, frequent, hot))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                yield _count_stripes(lang, texts, length, *shared.value)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last bundle so far, which may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                merged = _merge(pa.Table.from_batches([batch] if held is None else [held, batch]))
                held = merged.slice(merged.num_rows - 1)
                yield _frequent(merged.slice(0, merged.num_rows - 1), least)
        if held is not None:
            yield _frequent(held, least)

    key = ["lang", "bundle"]
    stripes = docs.mapInArrow(count, _BUNDLE).repartition(*key).sortWithinPartitions(*key)
    return stage_table(stripes.mapInArrow(merge, _COUNTED), f"phrases-{length + 1}")


def _bit_map(found: DataFrame) -> np.ndarray:
    """The places of all phrases found, as bits; 4,096 blocks of 4 KiB at most."""
    blocks = (
        found.where("place IS NOT NULL").groupBy(F.expr("place div 32768").alias("block"))
        .agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bits")).collect()
    )
    bits = np.zeros((1 << MAP_POWER) // 8, "uint8")
    for block, raw in blocks:
        bits[block * 4096:(block + 1) * 4096] = np.frombuffer(raw, "uint8")
    return bits


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``longest`` words with at least ``least`` occurrences in its
    language (``lang, phrase, length, n``), and the number of all words per language.

    ``docs`` holds ``lang`` and ``text``; a null language is ``und``, a null text empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    found = _level(texts, 0, least, 0, None, set())
    sizes = found.where("word IS NULL").groupBy("lang").agg(F.sum("n").alias("n_words"))
    everything = found.agg(F.sum(F.when(F.col("word").isNull(), F.col("n")))).first()[0] or 0
    whole = F.ltrim(F.concat_ws(" ", "phrase", "word")).alias("phrase")
    rows = lambda df, length: df.where("word IS NOT NULL").select("lang", whole, F.lit(length).alias("length"), "n")
    phrases = rows(found, 1)
    for length in range(1, longest):
        frequent = _bit_map(found)
        if not frequent.any():
            break
        hot = found.where((F.col("n") * HOT_SHARE >= everything) & F.col("word").isNotNull()).select("lang", whole)
        found = _level(texts, length, least, everything, frequent, set(map(tuple, hot.collect())))
        phrases = phrases.union(rows(found, length + 1))
    return phrases, sizes


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, subsumed_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts attract each other.

    A phrase of ``a`` occurrences, cut into parts with ``l`` and ``r`` of them, scores
    1000 a n / (l r), rounded down, where ``n`` counts all words of the language; its
    weakest cut counts, the first among equals.  Phrases inside a longer one that has at
    least ``subsumed_percent`` of their occurrences are left out.  All arithmetic is exact.
    """
    phrases, sizes = frequent_phrases(docs, longest, least)
    candidates = phrases.where("length > 1").withColumnRenamed("n", "a")
    shorter = F.explode(F.array(F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)")))
    inside = candidates.where("length > 2").select("lang", shorter.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = candidates.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * subsumed_percent)
    )
    cuts = kept.select("lang", "phrase", "a", "length", F.explode(F.expr("sequence(1, length - 1)")).alias("cut")).withColumns({
        "left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - length)"),
    })
    part = lambda side, n: phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    score = F.expr("(CAST(a AS DECIMAL(19, 0)) * n_words * 1000) div (CAST(l AS DECIMAL(19, 0)) * r)").alias("score")
    weakest = (
        cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(sizes, "lang")
        .groupBy("lang", "phrase", "a", F.col("n_words").alias("n")).agg(F.min(F.struct(score, "cut", "l", "r")).alias("least"))
        .select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score")
    )
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return weakest.withColumn("rank", F.row_number().over(best_first).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
