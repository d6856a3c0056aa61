"""Approximate and sampled statistics with stated error bounds.

- distinct counts: HyperLogLog++ (``approx_count_distinct``) with a relative
  standard deviation of 1%, so a 5% error is five standard deviations away;
- quantiles: Greenwald-Khanna sketches (``percentile_approx``) whose rank error
  is at most ``1 / accuracy`` of the group size;
- samples: a Bernoulli draw decided by a seeded hash of the row key, so the same
  seed selects the same rows however the input is partitioned or retried.

All are ordinary aggregates or filters: sketches merge on the map side and no
group is ever materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000
# Hash values are reduced to this many equally likely buckets to decide a draw.
SAMPLE_BUCKETS = 1 << 30


def approx_distinct(col: str, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(col, rsd).cast("double")


def approx_quantiles(col: str, probs: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    return F.percentile_approx(col, list(probs), accuracy)


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their share.

    Counts are exact: the per-key count is combined on the map side, so the
    shuffle carries one row per key and task.  The row total is one scalar
    fetched first, which turns the share test into a plain filter.  An exact
    share meets any tolerance an estimate would.
    """
    total = df.count()
    if total == 0:
        return df.select(key, F.lit(None).cast("double").alias("share_estimate")).limit(0)
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    share = F.col("__n") / F.lit(float(total))
    return counts.where(share >= min_share).select(key, share.alias("share_estimate"))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """Each row kept with probability ``fraction``, decided by a hash of its key
    and the seed; the draw is the same for every stratum, so it is stratified by
    construction and reproducible for a given seed."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(SAMPLE_BUCKETS))
    return df.where(h < F.lit(int(fraction * SAMPLE_BUCKETS)))
