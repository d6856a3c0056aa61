"""Connected components of a table of links.

Each round pulls every node's neighbours onto the smallest of them, first those
above the node and then those below it, so chains fold in half and the rounds
grow with the logarithm of the longest one.  A round is grouped minima and joins
with one row per node on one side; no node's neighbours are ever gathered in one
place.  Joins are always sort-merge joins: the driver would have to hold every side
that is broadcast, and a round has several.  Rounds are cut by ``checkpoint()`` into
the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _onto_smallest(links: DataFrame) -> DataFrame:
    """Link each ``u``'s neighbours ``v``, and ``u`` itself, to the least of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least.hint("merge"), "u")


def _both_ways(a: str, b: str) -> Column:
    """Each link as two rows ``u, v``, one for either end, from a single pass over the links."""
    ends = [F.struct(F.col(x).alias("u"), F.col(y).alias("v")) for x, y in ((a, b), (b, a))]
    return F.inline(F.array(*ends))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node that has a link; ``component`` is the
    smallest node it reaches.  Repeated links, links both ways and links of a node
    to itself are allowed; links with a null end are none."""
    now = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct().checkpoint()
    )
    before, state = None, _state(now)
    while state != before:
        above = _onto_smallest(now.select(_both_ways("u", "v"))).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        above = above.where("u != v").distinct()
        below = _onto_smallest(above)
        ends = F.inline(F.array(*(F.struct(F.col(end).alias("u"), F.col("m").alias("v")) for end in ("u", "v"))))
        now = below.select(ends).where("u != v").distinct().checkpoint()
        before, state = state, _state(now)
    roots = now.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
