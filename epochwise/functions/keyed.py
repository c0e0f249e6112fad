"""Keyed randomness and exact distributed ranks.

Row order and process-wide random state do not survive partitioning, so every
random draw is a hash of the seed, a tag and the row's keys:

    u(tag, k1, ...) = (h + 0.5) / 2^52

where ``h`` is the number in the first 13 hex digits of the MD5 of the UTF-8 text
``'42:tag:k1:...'``.  The same draw is available in SQL engines that have ``md5``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
_TWO52 = float(2 ** 52)


def _as_col(k) -> Column:
    if isinstance(k, Column):
        return k.cast("string")
    if isinstance(k, str):
        return F.col(k).cast("string")
    return F.lit(str(k))


def keyed_text(tag: str, *keys, seed: int = SEED) -> Column:
    """The hashed text ``'seed:tag:k1:...'``.  String keys name columns; use
    ``F.lit`` for literal strings and plain ints for literal numbers."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [_as_col(k) for k in keys]
    return F.concat_ws(":", *parts)


def u(tag: str, *keys, seed: int = SEED) -> Column:
    """Keyed uniform draw in (0, 1)."""
    h = F.conv(F.substring(F.md5(keyed_text(tag, *keys, seed=seed)), 1, 13), 16, 10)
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO52)


def z(tag: str, *keys, seed: int = SEED) -> Column:
    """Keyed standard normal draw (Box-Muller over two keyed uniforms)."""
    u1 = u(tag + ":z1", *keys, seed=seed)
    u2 = u(tag + ":z2", *keys, seed=seed)
    return F.sqrt(F.lit(-2.0) * F.ln(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def u_value(tag: str, *keys, seed: int = SEED) -> float:
    """The same draw computed locally, for a handful of scalar parameters."""
    import hashlib
    text = ":".join([str(seed), tag] + [str(k) for k in keys])
    h = int(hashlib.md5(text.encode("utf-8")).hexdigest()[:13], 16)
    return (h + 0.5) / _TWO52


DEFAULT_BUCKETS = 1 << 14


def exact_rank(df: DataFrame, order_cols: list, bucket: Column,
               group_cols: list | None = None, out: str = "rank0") -> DataFrame:
    """Add the exact 0-based position of each row within ``group_cols``.

    ``bucket`` must be monotone in the order (ordering by ``bucket`` then
    ``order_cols`` equals ordering by ``order_cols``).  Rows are counted per
    (group, bucket), the small count table is prefix-summed, and rows are
    numbered inside their bucket only, so no window ever holds a whole group.
    A bucket expression over a hashed draw keeps buckets evenly filled even when
    one group holds most of the rows.
    """
    group_cols = list(group_cols or [])
    d = df.withColumn("_bk", bucket)
    counts = d.groupBy(*group_cols, "_bk").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    if group_cols:
        w = Window.partitionBy(*group_cols).orderBy("_bk").rowsBetween(
            Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    # The offset table has one row per (group, bucket) present, which is
    # bounded by the bucket count times the groups; let AQE pick the join.
    within = Window.partitionBy(*group_cols, "_bk").orderBy(*order_cols)
    return (d.join(offsets, group_cols + ["_bk"])
            .withColumn(out, (F.row_number().over(within) - 1 + F.col("_off")).cast("bigint"))
            .drop("_bk", "_off"))


def uniform_bucket(draw: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket of a (0, 1) draw, monotone in the draw."""
    return F.least(F.floor(draw * F.lit(buckets)), F.lit(buckets - 1)).cast("int")


def random_rank(df: DataFrame, draw: Column, id_col: str, group_cols: list | None = None,
                out: str = "rank0", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact rank by a keyed draw, ties by smaller id."""
    d = df.withColumn("_u", draw)
    return exact_rank(d, ["_u", id_col], uniform_bucket(F.col("_u"), buckets),
                      group_cols, out).drop("_u")


def with_quantile_bucket(df: DataFrame, column: str, out: str = "_qb", buckets: int = 1024,
                         accuracy: int = 10_000) -> DataFrame:
    """Add a bucket column monotone in ``column`` with roughly equal row counts.

    Boundaries come from one approximate-quantile pass; rows are placed by a
    binary search over them (MLlib's Bucketizer), so ranking by a natural key
    still spreads its rows over many window partitions.
    """
    from pyspark.ml.feature import Bucketizer
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(F.col(column).cast("double"), probs, accuracy).alias("b")).first()["b"] or []
    splits = [float("-inf")] + sorted(set(float(b) for b in bounds)) + [float("inf")]
    d = df.withColumn("_qv", F.col(column).cast("double"))
    d = Bucketizer(splits=splits, inputCol="_qv", outputCol=out).transform(d)
    return d.withColumn(out, F.col(out).cast("int")).drop("_qv")
