"""Near-duplicate documents by SimHash.

A text's fingerprint has 64 bits; documents with nearly the same word sequences
differ in few of them.  Two fingerprints that differ in at most three bits share
at least five of their eight bytes.  The index therefore lists fingerprints by
the bytes at their positions: any two with five bytes in common agree in four
positions of the first seven, so each fingerprint is listed under the 35 choices
of four such bytes.  A pair that meets is kept if its count of shared positional
bytes reaches five and its bits then differ in at most three places.

Equal fingerprints are one node of the graph, so a text with a million copies
costs as much as one.  A node has at most 43,744 neighbours, whatever the data.
No table is broadcast, as each has a row for every distinct text.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.links import components
from sluice.workspace import stage_table

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BYTES = 8
#: Shingles whose bits are counted at once (64 bytes each).
_AT_ONCE = 1 << 17


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    text with fewer words than a shingle is one shingle, and one without words
    (null too) has fingerprint 0.  A bit is set if more than half of the shingle
    hashes, repeats included, have it.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    total, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    ends = ends[size - 1 :].tolist()
    for k in range(0, len(ends), _AT_ONCE):
        hashes = [digest(joined[a:b], 42) for a, b in zip(starts[k : k + _AT_ONCE], ends[k : k + _AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(total * 2 > len(ends), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """``fingerprint`` of each whole text."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: fingerprint(x, shingle)).astype("int64")

    return of(F.coalesce(text, F.lit("")))


def _shared_bytes(a: Column, b: Column) -> Column:
    """How many of the eight byte positions hold the same byte in both."""
    differing = a.bitwiseXOR(b)
    same = [
        (differing.bitwiseAND(F.lit(0xFF << 8 * i if i < 7 else -(1 << 56))) == 0).cast("int") for i in range(_BYTES)
    ]
    return sum(same[1:], same[0])


def near_pairs(fingerprints: DataFrame, max_bits: int = 3, indexed: int = 4) -> DataFrame:
    """``a, b`` (with ``a < b``): the distinct values of ``fp`` at most ``max_bits``
    bits apart.

    ``indexed`` bytes make one index entry.  More bytes give more entries for each
    fingerprint but fewer chance meetings: 4 suits up to some billion texts, 5
    more than that.  A pair can come back once for each entry it shares.
    """
    least = _BYTES - max_bits
    if not 1 <= indexed <= least:
        raise ValueError(f"indexed must be 1 to {least} for {max_bits} bits")
    positions = range(_BYTES - least + indexed)
    # The last byte of the masked value is free while it is not indexed; with all eight in use the choice goes beside it.
    entries = F.array(*(
        F.struct(F.lit(k).cast("byte").alias("choice"), F.col("fp").bitwiseAND(F.lit(_mask(chosen))).alias("bytes"))
        for k, chosen in enumerate(combinations(positions, indexed))
    ))
    listed = fingerprints.select("fp", F.explode(entries).alias("e")).select("fp", "e.choice", "e.bytes")
    a, b = listed.withColumnRenamed("fp", "a"), listed.withColumnRenamed("fp", "b")
    met = a.join(b.hint("merge"), ["choice", "bytes"]).where(
        (F.col("a") < F.col("b"))
        & (_shared_bytes(F.col("a"), F.col("b")) >= least)
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    )
    return met.select("a", "b")


def _mask(positions: tuple[int, ...]) -> int:
    """A signed 64-bit mask over the bytes at ``positions``."""
    value = sum(0xFF << 8 * i for i in positions)
    return value - (1 << 64) if value >> 63 else value


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 lowercase hexadecimal digits; ``component_id`` the
    smallest id that links of at most ``max_bits`` differing bits reach, the row's
    own included.  Rows with a null id take part under the null id and come last
    in every choice of the smallest.  Other columns are ignored.
    """
    prints = stage_table(
        docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle).alias("fp")), "fingerprints"
    )
    nodes = prints.groupBy("fp").agg(F.min("id").alias("first"))
    links = near_pairs(nodes.select("fp"), max_bits)
    first = components(links, "a", "b").withColumnRenamed("node", "fp")
    # A component's id is the smallest document id, not that of its smallest fingerprint.
    grouped = nodes.join(first.hint("merge"), "fp", "left").withColumn("root", F.coalesce("component", "fp"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest.hint("merge"), "root").select("fp", "component_id")
    return prints.join(named.hint("merge"), "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
