"""Evaluation metrics over logged predictions.

Every metric is a partial-plus-final aggregate: Spark combines rows map-side
before the shuffle, so the exchanged data is one small record per group and
task however large the predictions table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochwise.functions import arrays as ax

KEY = ["run_id", "epoch", "example_id"]


def clean_predictions(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Usable, de-duplicated prediction rows.

    Rows with a NULL label, NULL logits or a NaN logit are dropped first (the
    filter reaches the scan), then re-sent copies, which agree on every column,
    collapse to one row per (run_id, epoch, example_id).  ``z`` holds the logits
    as doubles and ``width`` their count.
    """
    keep = [c for c in columns if c not in KEY]
    d = (raw.select(*KEY, *keep)
         .filter(F.col("label").isNotNull() & F.col("logits").isNotNull())
         .filter(~F.exists("logits", lambda x: F.isnan(x))))
    # Copies agree on every column, so grouping by ``split`` as well keeps one
    # row per key and lets a later filter on the split reach the scan.
    group = KEY + [c for c in keep if c == "split"]
    d = d.groupBy(*group).agg(*[F.any_value(c).alias(c) for c in keep if c not in group])
    return d.withColumn("z", ax.as_doubles(F.col("logits"))).withColumn("width", F.size("logits"))


def binary_rows(d: DataFrame) -> DataFrame:
    """Rows with one logit, with probability ``p``."""
    return (d.filter(F.col("width") == 1)
            .withColumn("z0", F.col("z")[0])
            .withColumn("p", ax.sigmoid(F.col("z0"))))


def multiclass_rows(d: DataFrame) -> DataFrame:
    """Rows with two or more logits and an in-range label, with ``pred`` and ``lse``."""
    return (d.filter((F.col("width") >= 2) & (F.col("label") >= 0) & (F.col("label") < F.col("width")))
            .withColumn("_m", F.array_max("z"))
            .withColumn("lse", ax.log_sum_exp(F.col("z"), F.col("_m")))
            .withColumn("pred", ax.argmax(F.col("z")))
            .drop("_m"))


def cross_entropy_at(label) -> F.Column:
    """-ln softmax(z)[label] on multiclass rows (needs ``z`` and ``lse``)."""
    return F.col("lse") - F.get(F.col("z"), label.cast("int"))


def confusion(d: DataFrame, group: list[str], inclusive: bool = True) -> DataFrame:
    """TP, TN, FP, FN and accuracy, precision, recall, F1 (0 on a zero denominator)."""
    pos = (F.col("p") >= 0.5) if inclusive else (F.col("p") > 0.5)
    y = F.col("label") == 1
    c = d.groupBy(*group).agg(
        F.count_if(pos & y).alias("tp"), F.count_if(~pos & ~y).alias("tn"),
        F.count_if(pos & ~y).alias("fp"), F.count_if(~pos & y).alias("fn"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    c = (c.withColumn("accuracy", ratio(F.col("tp") + F.col("tn"),
                                        F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")))
         .withColumn("precision", ratio(F.col("tp"), F.col("tp") + F.col("fp")))
         .withColumn("recall", ratio(F.col("tp"), F.col("tp") + F.col("fn"))))
    return c.withColumn("f1", ratio(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                    F.col("precision") + F.col("recall")))
