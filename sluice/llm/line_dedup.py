"""Removing lines that an earlier line matches but for a few edits, in DataFrame expressions.

Two lines at most ``edits`` edits apart share a segment: cut the shorter one into
``edits + 1`` segments, and one of them survives unedited, near its old place.
Every distinct line lists its own segments, and looks up those substrings of
itself that could be a segment of a line of its length or up to ``edits`` shorter.
Lines that meet are compared by edit distance in a band around the diagonal.

The band is held in bits: one number for each count of edits has a bit for every
diagonal that this many edits can reach, and each character moves all diagonals
at once.

Equal lines meet as one, so a line that a third of all documents hold is compared
no more often than any other.  Where many different
lines share a segment, each is first compared with the earliest of them alone;
only those that this leaves in place are compared with the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.expressions import SPACES, let, lines
from sluice.workspace import stage_table


def _after_common_start(a: Column, b: Column, body) -> Column:
    """``body`` of the two texts without the start that they share, found by halving steps."""
    steps = F.transform(F.sequence(F.lit(0), F.lit(30)), lambda k: F.call_function("shiftright", F.lit(1 << 30), k))
    shared = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= F.length(a)) & (at + step <= F.length(b)) & (F.substr(a, at + 1, step) == F.substr(b, at + 1, step)), at + step
    ).otherwise(at))
    return let(shared, lambda n: let(F.struct(F.substr(a, n + 1).alias("a"), F.substr(b, n + 1).alias("b")), lambda rest: body(rest["a"], rest["b"])))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether inserting, deleting and replacing at most ``edits`` characters turns ``a`` into ``b``.

    What the two share at their start and end takes no edit, so only what lies
    between is compared character by character.
    """
    width, middle = 2 * edits + 1, edits
    band = (1 << width) - 1
    any_of = lambda masks: reduce(Column.bitwiseOR, masks)

    def reach(rows: list[Column]) -> list[Column]:
        """Adds what inserting characters of ``b`` reaches, one diagonal up for each edit."""
        for e in range(1, edits + 1):
            rows[e] = any_of([rows[e], F.shiftleft(rows[e - 1], 1)]).bitwiseAND(F.lit(band))
        return rows

    def run(x: Column, y: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            char = F.get(x, i)
            same = any_of([
                F.when(F.get(y, i + (d - middle)) == char, F.lit(1 << d)).otherwise(F.lit(0)) for d in range(width)
            ])
            old = [state[f"e{e}"] for e in range(edits + 1)]
            return let(same, lambda m: F.struct(*(
                row.alias(f"e{e}") for e, row in enumerate(reach([
                    old[e].bitwiseAND(m) if e == 0 else any_of([old[e].bitwiseAND(m), old[e - 1], F.shiftright(old[e - 1], 1)])
                    for e in range(edits + 1)
                ]))
            )))

        start = F.struct(*(F.lit(sum(1 << middle + k for k in range(e + 1))).alias(f"e{e}") for e in range(edits + 1)))
        places = F.when(F.size(x) > 0, F.sequence(F.lit(0), F.size(x) - 1)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(places, start, step, lambda s: (
            F.call_function("shiftright", s[f"e{edits}"], F.size(y) - F.size(x) + middle).bitwiseAND(F.lit(1)) == 1
        ))

    characters = lambda s: F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, ""))
    close = F.abs(F.length(a) - F.length(b)) <= edits
    between = _after_common_start(a, b, lambda p, q: _after_common_start(F.reverse(p), F.reverse(q), lambda x, y: (
        let(characters(x), lambda xs: let(characters(y), lambda ys: run(xs, ys)))
    )))
    return F.when(close, between).otherwise(False)


def _odd_characters(line: Column) -> Column:
    """A bit for each character (by code, modulo 64) that the line holds an odd number of times.

    An edit changes two bits at most, so lines that differ in more than twice the
    edits allowed need no comparison.
    """
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.ascii(c), F.lit(64)).cast("int"))
    return F.aggregate(F.split(line, ""), F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(bit(c)))


def _near(a: str, b: str, edits: int) -> Column:
    """Whether the lines in columns ``<a>_line`` and ``<b>_line`` are near enough."""
    alike = F.bit_count(F.col(f"{a}_odd").bitwiseXOR(F.col(f"{b}_odd"))) <= 2 * edits
    return F.when(alike, within_edits(F.col(f"{a}_line"), F.col(f"{b}_line"), edits)).otherwise(False)


def _segments(lines_of: DataFrame, edits: int) -> DataFrame:
    """``id, place, h1, key, own``: the substrings of each line that could be a segment of one up to ``edits`` shorter.

    ``own`` marks the line's own segments.  A key holds the segment's number, the
    length of the line it belongs to, and the text.
    """
    parts = edits + 1
    # Edits before a segment shift it, and so do those after it, seen from the end.
    choices = F.array(*(
        F.struct(*(F.lit(v).alias(n) for n, v in (("shorter", shorter), ("k", k), ("shift", shift))))
        for shorter in range(edits + 1) for k in range(parts)
        for shift in range(max(-k, shorter - (edits - k)), min(k, shorter + (edits - k)) + 1)
    ))
    k, length = F.col("c.k"), F.col("chars") - F.col("c.shorter")
    size = F.call_function("div", length, F.lit(parts)).cast("int")
    longer = k - (parts - length % parts)  # from 0 on, the segment is one character longer
    start = size * k + F.greatest(longer, F.lit(0)) + F.col("c.shift") + 1
    extent = F.when(longer >= 0, size + 1).otherwise(size)
    return lines_of.select("id", "place", "h1", "line", "chars", F.explode(choices).alias("c")).where(
        (start >= 1) & (start + extent - 1 <= F.col("chars"))
    ).select(
        "id", "place", "h1", F.xxhash64(F.substr("line", start, extent), k, length).alias("key"),
        ((F.col("c.shorter") == 0) & (F.col("c.shift") == 0)).alias("own"),
    )


def near_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 2, least_chars: int = 30
) -> DataFrame:
    """``id_col, gone``: for each document that loses lines, their places (from 0).

    A line goes if an earlier one (in a document with a smaller id, or higher up in
    the same one) is at most ``edits`` edits away, as the documents stood on input.
    In lines of fewer than ``least_chars`` characters a few edits make another line,
    so those go only if an earlier one equals them, and stay if they hold no word.
    Documents with a null id lose none; documents that share an id
    lose the same places.
    """
    if edits < 1 or least_chars <= edits:
        raise ValueError("lines must be longer than the edits allowed, and one edit the least")
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    long_enough = F.col("chars") >= least_chars
    listed_lines = (
        keyed.select("id", F.posexplode(lines(F.col("text"))).alias("place", "line")).withColumn("chars", F.length("line"))
        .where(long_enough | (F.btrim("line", F.lit(SPACES)) != "")).withColumn("h1", F.xxhash64("line"))
    )
    long_lines = listed_lines.where(long_enough)
    spot = F.struct("id", "place")
    hashed = stage_table(listed_lines.select("id", "place", "h1", F.xxhash64(F.lit(1), "line").alias("h2")), "lines")
    first = hashed.groupBy("h1", "h2").agg(F.min(spot).alias("first"), F.max(spot).alias("last"))
    again = hashed.join(first.where("first != last"), ["h1", "h2"]).where(spot != F.col("first")).select("id", "place")

    # Few segments stand in two different lines; only those go on to be matched.
    # Listing all segments twice costs less than storing them.  What two lines share
    # grows with the corpus, so the joins with it are merge joins at every size.
    listed = _segments(long_lines, edits)
    shared = stage_table(
        listed.groupBy("key").agg(F.min("h1").alias("low"), F.max("h1").alias("high"), F.max("own").alias("owned"))
        .where("owned and low != high").select("key"), "shared-segments",
    )
    listed = stage_table(listed.join(shared.hint("merge"), "key", "left_semi"), "segments-in-two").select("key", "h1", "own", spot.alias("spot"))
    earliest = listed.where("own").groupBy("key").agg(F.min(F.struct("spot", "h1")).alias("lead"))
    met = stage_table(
        listed.join(earliest, "key").where(F.col("h1") != F.col("lead.h1"))
        .groupBy("key", "h1", "own").agg(F.min("spot").alias("spot"), F.min("lead.spot").alias("lead")), "line-matches",
    )
    # Only the texts of lines that met another one are fetched.
    places = (
        met.select(F.explode(F.array("lead", "spot")).alias("s")).select("s.*").distinct()
        .groupBy("id").agg(F.collect_list("place").alias("places"))
    )
    line_at = let(lines(F.col("text")), lambda all_lines: F.transform(
        "places", lambda k: F.struct(k.alias("place"), F.get(all_lines, k).alias("line"))
    ))
    texts = stage_table(
        keyed.join(places.hint("merge"), "id").select("id", F.explode(line_at).alias("l")).select(F.struct("id", "l.place").alias("spot"), "l.line", _odd_characters(F.col("l.line")).alias("odd")), "line-texts"
    )

    def later_of_near(pairs: DataFrame) -> DataFrame:
        """The later line of each pair (``a``, ``b``) that is near enough."""
        ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return (
            ordered.join(texts.withColumnsRenamed({"spot": "a", "line": "a_line", "odd": "a_odd"}), "a")
            .join(texts.withColumnsRenamed({"spot": "b", "line": "b_line", "odd": "b_odd"}), "b")
            .where(_near("a", "b", edits)).select(F.col("b").alias("spot")).distinct()
        )

    with_lead = stage_table(later_of_near(met.select(F.col("lead").alias("a"), F.col("spot").alias("b"))), "near-lines")

    # The rest carry their texts into the join, which passes on near lines only, not every pair that met.
    worded = stage_table(met.select("key", "spot", "own").join(texts, "spot"), "line-rest")
    earlier = worded.select("key", F.col("spot").alias("a"), F.col("line").alias("a_line"), F.col("odd").alias("a_odd"), F.col("own").alias("a_own"))
    later = worded.join(with_lead, "spot", "left_anti").withColumnsRenamed({"key": "b_key", "spot": "b", "line": "b_line", "odd": "b_odd", "own": "b_own"})
    near_rest = earlier.join(
        later, (F.col("key") == F.col("b_key")) & (F.col("a") < F.col("b")) & (F.col("a_own") | F.col("b_own"))
        & _near("a", "b", edits), "inner",
    )
    near = with_lead.union(near_rest.select(F.col("b").alias("spot")).distinct()).select("spot.*")
    # A line close to an earlier one goes wherever it stands; its repeats are in `again`.
    return near.union(again).groupBy("id").agg(F.collect_set("place").alias("gone")).withColumnRenamed("id", id_col)


def remove_near_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 2, least_chars: int = 30
) -> DataFrame:
    """``id_col, n_lines, n_removed, kept`` for every row of ``docs``.

    ``near_lines`` says which lines go; ``kept`` joins the others with line feeds.
    A null text is empty.  Other columns are ignored.
    """
    gone = near_lines(docs, id_col, text_col, edits, least_chars)
    joined = docs.select(id_col, F.col(text_col).alias("text")).join(gone, id_col, "left")
    return joined.select(
        id_col, F.size(lines(F.col("text"))).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
        without(F.col("text"), F.col("gone")).alias("kept"),
    )


def without(text: Column, places: Column) -> Column:
    """The text without the lines at ``places`` (from 0; null: none)."""
    stays = let(F.sort_array(places), lambda gone: let(lines(text), lambda all_lines: F.array_join(F.flatten(
        # The stretches between removed lines, so that a long text costs no search for each line.
        F.transform(F.sequence(F.lit(0), F.size(gone)), lambda k: let(
            F.coalesce(F.get(gone, k - 1) + 1, F.lit(0)),
            lambda start: F.slice(all_lines, start + 1, F.coalesce(F.get(gone, k), F.size(all_lines)) - start),
        ))), "\n")))
    return F.when(places.isNull(), F.coalesce(text, F.lit(""))).otherwise(stays)
