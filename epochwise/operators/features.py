"""Feature encoding, scaling, masking and imputation.

Fitting is an aggregate over the fit rows that yields a small statistics table
(one value per feature or category); applying it is a narrow projection with
the statistics inlined as literals, so the transform runs inside whole-stage
code generation and never shuffles the data.  ``fit`` and ``transform`` are
separate so that test rows never influence fitted values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epochwise.functions.keyed import exact_rank, u
from epochwise.operators.joins import BROADCAST_MAX_ROWS

MAX_CATEGORIES = 10_000


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that NULL is the only missing marker."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def assemble(cols: list[str]) -> Column:
    """Pack columns into one ``array<double>``; NaN and NULL become NULL elements."""
    return F.array(*[nan_to_null(F.col(c).cast("double")) for c in cols])


def _lit_array(values) -> Column:
    return F.array(*[F.lit(None).cast("double") if v is None else F.lit(float(v))
                     for v in values])


# ---------------------------------------------------------------- fitting

def fit_moments(df: DataFrame, features: str, width: int) -> dict:
    """Per element of an array column: count, mean, population and sample deviation,
    minimum and maximum of the non-NULL values.  One aggregate pass."""
    aggs = []
    for i in range(width):
        x = F.col(features)[i]
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                 F.stddev_pop(x).alias(f"sp{i}"), F.stddev_samp(x).alias(f"ss{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    r = df.agg(*aggs).first()
    return {k: [r[f"{k}{i}"] for i in range(width)] for k in ("n", "m", "sp", "ss", "lo", "hi")}


def stats_frame(spark: SparkSession, names: list[str], **columns) -> DataFrame:
    """The fitted statistics as a small table: one row per feature."""
    rows = [(n, *[None if columns[k][i] is None else float(columns[k][i]) for k in columns])
            for i, n in enumerate(names)]
    schema = "feature string, " + ", ".join(f"{k} double" for k in columns)
    return spark.createDataFrame(rows, schema)


def _require_observed(names, counts):
    empty = [n for n, c in zip(names, counts) if not c]
    if empty:
        raise ValueError(f"no observed value to fit feature(s): {', '.join(empty)}")


# ---------------------------------------------------------------- scaling

def standard_scale(df: DataFrame, features: str, means, sds, out: str | None = None) -> DataFrame:
    """(x - mean) / sd per element; an sd of 0 (or none) counts as 1; NULL stays NULL."""
    sd = [1.0 if (s is None or s == 0) else s for s in sds]
    m, s = _lit_array(means), _lit_array(sd)
    expr = F.transform(F.col(features), lambda x, i: (x - F.get(m, i)) / F.get(s, i))
    return df.withColumn(out or features, expr)


def minmax_scale(df: DataFrame, features: str, lows, highs, out: str | None = None) -> DataFrame:
    """(x - min) / (max - min) per element, unclipped; a zero range counts as 1."""
    rng = [1.0 if (lo is None or hi is None or hi - lo == 0) else hi - lo
           for lo, hi in zip(lows, highs)]
    lo_a, r_a = _lit_array(lows), _lit_array(rng)
    expr = F.transform(F.col(features), lambda x, i: (x - F.get(lo_a, i)) / F.get(r_a, i))
    return df.withColumn(out or features, expr)


# ---------------------------------------------------------------- masking and filling

def mask_cells(df: DataFrame, id_col: str, features: str, names: list[str], p: float,
               tag: str = "mask", count_col: str | None = "n_masked") -> DataFrame:
    """Blank cell (id, name) when ``u(tag, id, name) < p``.

    ``p`` is not part of the key, so a smaller mask is a subset of a larger one.
    ``count_col`` counts cells that were observed and got blanked.
    """
    draws = F.array(*[u(tag, id_col, F.lit(n)) for n in names])
    masked = F.transform(F.col(features), lambda x, i: F.when(F.get(draws, i) < F.lit(p),
                                                              F.lit(None).cast("double")).otherwise(x))
    d = df
    if count_col:
        hits = F.aggregate(
            F.transform(F.col(features), lambda x, i: F.when(
                x.isNotNull() & (F.get(draws, i) < F.lit(p)), 1).otherwise(0)),
            F.lit(0), lambda a, b: a + b)
        d = d.withColumn(count_col, hits.cast("int"))
    return d.withColumn(features, masked)


def fill_missing(df: DataFrame, features: str, values, out: str | None = None) -> DataFrame:
    """Replace NULL elements by a per-element fill value."""
    v = _lit_array(values)
    return df.withColumn(out or features,
                         F.transform(F.col(features), lambda x, i: F.coalesce(x, F.get(v, i))))


def count_nulls(c: Column) -> Column:
    """Number of NULL elements of an array."""
    return F.size(F.filter(c, lambda x: x.isNull())).cast("int")


# ---------------------------------------------------------------- exact quantiles

def exact_medians(df: DataFrame, features: str, width: int, buckets: int = 256) -> list:
    """Exact median of each element's observed values, midpoint for even counts.

    Scales without holding any feature's values in one task: values are first
    collapsed to (feature, value, count), split into value ranges by approximate
    quantile boundaries, and only the one or two ranges holding the middle ranks
    are ordered exactly.
    """
    long = (df.select(F.posexplode(F.col(features)).alias("f", "v"))
            .filter(F.col("v").isNotNull()))
    dv = long.groupBy("f", "v").agg(F.count(F.lit(1)).alias("c"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = long.groupBy("f").agg(F.percentile_approx("v", probs, 10 * buckets).alias("b"),
                                   F.count(F.lit(1)).alias("n"))
    dvb = (dv.join(bounds, "f")
           .withColumn("bk", F.size(F.filter(F.col("b"), lambda b: b < F.col("v"))))
           .drop("b"))
    per_bucket = dvb.groupBy("f", "bk", "n").agg(F.sum("c").alias("bc"))
    w = Window.partitionBy("f").orderBy("bk").rowsBetween(Window.unboundedPreceding, -1)
    offs = (per_bucket.withColumn("off", F.coalesce(F.sum("bc").over(w), F.lit(0)))
            .withColumn("k1", F.expr("(n - 1) div 2")).withColumn("k2", F.expr("n div 2"))
            .filter(((F.col("k1") >= F.col("off")) & (F.col("k1") < F.col("off") + F.col("bc")))
                    | ((F.col("k2") >= F.col("off")) & (F.col("k2") < F.col("off") + F.col("bc")))))
    cand = dvb.join(offs.select("f", "bk", "off", "k1", "k2"), ["f", "bk"])
    cw = Window.partitionBy("f", "bk").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cand = cand.withColumn("hi", F.col("off") + F.sum("c").over(cw)).withColumn("lo", F.col("hi") - F.col("c"))
    picks = (cand.groupBy("f").agg(
        F.max(F.when((F.col("k1") >= F.col("lo")) & (F.col("k1") < F.col("hi")), F.col("v"))).alias("v1"),
        F.max(F.when((F.col("k2") >= F.col("lo")) & (F.col("k2") < F.col("hi")), F.col("v"))).alias("v2"))
        .collect())
    med = [None] * width
    for r in picks:
        med[r["f"]] = (r["v1"] + r["v2"]) / 2.0
    return med


def approx_medians(df: DataFrame, features: str, width: int, accuracy: int = 10_000) -> list:
    """Approximate median of each element in one bounded-memory pass (rank error about 1/accuracy)."""
    r = df.agg(*[F.percentile_approx(F.col(features)[i], 0.5, accuracy).alias(f"q{i}")
                 for i in range(width)]).first()
    return [r[f"q{i}"] for i in range(width)]


# ---------------------------------------------------------------- one-hot encoding

def category_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop-first one-hot encoder as a table: column, category, position.

    Per column the distinct non-NULL values stand in code-point order.  The first has no
    position; the rest are numbered from 0, column after column.  Values are ranked within
    ranges of equal first bytes, so any number of categories will do.
    """
    stack = F.explode(F.array(*[F.struct(F.lit(i).alias("c"), F.lit(c).alias("column"), F.col(c).cast("string").alias("category"))
                                for i, c in enumerate(columns)]))
    cats = df.select(stack.alias("s")).select("s.*").filter(F.col("category").isNotNull()).distinct()
    start = F.conv(F.rpad(F.hex(F.substring(F.encode("category", "UTF-8"), 1, 2)), 4, "0"), 16, 10).cast("long")
    ranked = exact_rank(cats, ["c", "category"], F.col("c") * 65536 + start, out="r").persist()
    firsts = sorted(tuple(row) for row in ranked.groupBy("c").agg(F.min("r")).collect())
    dropped = F.coalesce(*(F.when(F.col("c") == c, F.lit(k + 1)) for k, (c, _) in enumerate(firsts)), F.lit(0))
    is_first = F.col("r").isin([r for _, r in firsts])
    return ranked.select("column", "category", F.when(~is_first, F.col("r") - dropped).cast("int").alias("position"))


def fit_categories(df: DataFrame, columns: list[str], max_categories: int = MAX_CATEGORIES) -> list:
    """The rows of :func:`category_table`, for encoders small enough to become part of a plan.

    Returns [(column, value, position or None)] in order.
    """
    table = category_table(df, columns)
    n = table.count()
    if n > max_categories:
        raise ValueError(f"{n} categories exceed the limit of {max_categories}; join category_table instead")
    order = {c: i for i, c in enumerate(columns)}
    return sorted((tuple(r) for r in table.collect()), key=lambda r: (order[r[0]], r[1].encode("utf-8")))


def one_hot_positions(df: DataFrame, columns: list[str], table: DataFrame, out: str) -> DataFrame:
    """Add the row's positions in the encoded vector: a sparse indicator vector of any width."""
    few = table.count() <= BROADCAST_MAX_ROWS
    for i, c in enumerate(columns):
        own = table.filter((F.col("column") == c) & F.col("position").isNotNull()).select(
            F.col("category").alias(f"_v{i}"), F.col("position").alias(f"_p{i}"))
        df = df.join(F.broadcast(own) if few else own, F.col(c).cast("string") == F.col(f"_v{i}"), "left").drop(f"_v{i}")
    places = [f"_p{i}" for i in range(len(columns))]
    return df.withColumn(out, F.array_compact(F.array(*places))).drop(*places)


def dense_indicators(positions: str, width: int) -> Column:
    """A vector of ``width`` zeros with 1.0 at the given ascending positions."""
    if not width:
        return F.array().cast("array<double>")
    # Runs of zeros between the positions, so the work is in proportion to the width alone.
    ends = F.concat(F.col(positions), F.array(F.lit(width)))
    starts = F.concat(F.array(F.lit(-1)), F.col(positions))
    runs = F.zip_with(starts, ends, lambda a, b: F.concat(
        F.when(a >= 0, F.array(F.lit(1.0))).otherwise(F.array().cast("array<double>")), F.array_repeat(F.lit(0.0), b - a - 1)))
    return F.flatten(runs)


def one_hot_vector(encoder: list) -> Column:
    """Indicator vector (1.0 or 0.0 per kept category); unseen or NULL values give zeros."""
    items = [F.when(F.col(c).cast("string") == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
             for c, v, p in sorted((e for e in encoder if e[2] is not None), key=lambda e: e[2])]
    return F.array(*items) if items else F.array().cast("array<double>")
