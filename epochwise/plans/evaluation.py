"""Evaluation jobs over the predictions log: accuracy, losses, confusion counts,
entropy, per-slice accuracy, per-row transforms and run rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epochwise.functions import arrays as ax
from epochwise.operators import metrics as mx
from epochwise.sources.tables import read_table

GROUP = ["run_id", "epoch", "split"]


def _clean(spark: SparkSession, base_dir: str, extra: list[str]) -> DataFrame:
    raw = read_table(spark, base_dir, "predictions")
    return mx.clean_predictions(raw, ["split", "label", "logits"] + extra)


def regression_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probabilities of binary runs scored as regression outputs."""
    d = mx.binary_rows(_clean(spark, base_dir, [])).withColumn("e", F.col("p") - F.col("label"))
    g = d.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("e") * F.col("e")).alias("mse"),
        F.avg(F.abs("e")).alias("mae"), F.sum(F.col("e") * F.col("e")).alias("_sse"),
        F.var_pop(F.col("label").cast("double")).alias("_var"))
    return g.select(*GROUP, "n", "mse", "mae", (F.col("mse") / 2).alias("half_mse"),
                    F.sqrt("mse").alias("rmse"),
                    (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * F.col("n"))).alias("r2"))


def binary_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of binary runs at a strict 0.5 threshold."""
    d = mx.binary_rows(_clean(spark, base_dir, []))
    hit = (F.when(F.col("p") > 0.5, 1).otherwise(0) == F.col("label")).cast("double")
    return d.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def multiclass_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Argmax accuracy and error rate of multiclass runs."""
    d = mx.multiclass_rows(_clean(spark, base_dir, []))
    g = d.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"),
                              F.avg((F.col("pred") == F.col("label")).cast("double")).alias("accuracy"))
    return g.withColumn("error", F.lit(1.0) - F.col("accuracy"))


def confusion_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and derived ratios of binary runs, inclusive 0.5 threshold."""
    return mx.confusion(mx.binary_rows(_clean(spark, base_dir, [])), GROUP, inclusive=True)


def threshold_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts of binary runs at every decision threshold, and the area under the ROC curve.

    One histogram of the scores gives all counts: those at a threshold are sums over the
    scores from there up.  Sums run within narrow score ranges and over the ranges'
    totals, so no task sorts a whole run.
    """
    d = mx.binary_rows(_clean(spark, base_dir, [])).filter(F.col("label").isin(0, 1))
    score = F.when(F.col("z0") == 0, F.lit(0.0)).otherwise(F.col("z0"))
    hist = (d.groupBy(*GROUP, score.alias("z")).agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n"))
            .withColumn("part", F.floor(F.greatest(F.lit(-1e4), F.least(F.lit(1e4), F.col("z") * 32)))))
    above = Window.partitionBy(*GROUP).orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    all_parts = Window.partitionBy(*GROUP)
    parts = (hist.groupBy(*GROUP, "part").agg(F.sum("p").alias("pp"), F.sum("n").alias("pn"))
             .select(*GROUP, "part", F.coalesce(F.sum("pp").over(above), F.lit(0)).alias("p_above"),
                     F.coalesce(F.sum("pn").over(above), F.lit(0)).alias("n_above"),
                     F.sum("pp").over(all_parts).alias("all_p"), F.sum("pn").over(all_parts).alias("all_n")))
    within = Window.partitionBy(*GROUP, "part").orderBy(F.desc("z"))
    rows = (hist.join(parts, [*GROUP, "part"])
            .withColumn("tp", F.col("p_above") + F.sum("p").over(within))
            .withColumn("fp", F.col("n_above") + F.sum("n").over(within)))
    # Pairs won by the label-1 row, ties half.
    won = (rows.groupBy(*GROUP).agg(F.sum(F.col("n") * (F.col("tp") - F.col("p") / 2)).alias("won"))
           .withColumnsRenamed({c: f"_{c}" for c in GROUP}))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("all_p") - F.col("tp")

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
    return (rows.join(won, [F.col(c) == F.col(f"_{c}") for c in GROUP])
            .select(*GROUP, F.col("z").cast("float").alias("threshold"), "tp", "fp", (F.col("all_n") - fp).alias("tn"),
                    fn.alias("fn"), precision.alias("precision"), recall.alias("recall"),
                    ratio(2 * precision * recall, precision + recall).alias("f1"), ratio(fp, F.col("all_n")).alias("fpr"),
                    F.try_divide(F.col("won"), F.col("all_p").cast("double") * F.col("all_n")).alias("auc")))


def binary_log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean binary cross-entropy from logits."""
    d = mx.binary_rows(_clean(spark, base_dir, []))
    return d.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"),
                                 F.avg(ax.softplus_loss(F.col("z0"), F.col("label").cast("double")))
                                 .alias("log_loss"))


def cross_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean softmax cross-entropy of multiclass runs."""
    d = mx.multiclass_rows(_clean(spark, base_dir, []))
    return d.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"),
                                 F.avg(mx.cross_entropy_at(F.col("label"))).alias("cross_entropy"))


def mixed_label_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss and accuracy on mixed training rows, both labels credited by the mixing weight."""
    d = mx.multiclass_rows(_clean(spark, base_dir, ["label_b", "lam"]))
    mixed = F.col("lam").isNotNull() & F.col("label_b").isNotNull()
    ce_a = mx.cross_entropy_at(F.col("label"))
    ce_b = mx.cross_entropy_at(F.col("label_b"))
    hit_a = (F.col("pred") == F.col("label")).cast("double")
    hit_b = (F.col("pred") == F.col("label_b")).cast("double")
    d = (d.withColumn("loss", F.when(mixed, F.col("lam") * ce_a + (F.lit(1.0) - F.col("lam")) * ce_b)
                      .otherwise(ce_a))
         .withColumn("credit", F.when(mixed, F.col("lam") * hit_a + (F.lit(1.0) - F.col("lam")) * hit_b)
                     .otherwise(hit_a)))
    g = d.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), F.count_if(mixed).alias("n_mixed"),
                              F.avg("loss").alias("loss"), F.avg("credit").alias("accuracy"))
    runs = g.groupBy("run_id").agg(F.sum("n_mixed").alias("_m")).filter("_m > 0").select("run_id")
    return g.join(runs, "run_id", "left_semi").select(*GROUP, "n", "n_mixed", "loss", "accuracy")


def entropy_rows(d: DataFrame) -> DataFrame:
    """Per-row predictive entropy of multiclass rows."""
    return d.withColumn("ent", ax.entropy(ax.softmax(F.col("z"), F.col("lse"))))


def prediction_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of per-batch mean entropies per (run, epoch, split)."""
    d = entropy_rows(mx.multiclass_rows(_clean(spark, base_dir, ["batch_id"])))
    b = d.groupBy(*GROUP, "batch_id").agg(F.avg("ent").alias("be"))
    return b.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_batches"), F.avg("be").alias("entropy"))


def epoch_rows(d: DataFrame) -> DataFrame:
    """Row loss and correctness for binary and multiclass rows together."""
    b = mx.binary_rows(d).select(
        *GROUP, "batch_id",
        ax.softplus_loss(F.col("z0"), F.col("label").cast("double")).alias("loss"),
        (F.when(F.col("p") > 0.5, 1).otherwise(0) == F.col("label")).cast("int").alias("hit"))
    m = mx.multiclass_rows(d).select(
        *GROUP, "batch_id", mx.cross_entropy_at(F.col("label")).alias("loss"),
        (F.col("pred") == F.col("label")).cast("int").alias("hit"))
    return b.unionByName(m)


def epoch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-epoch loss (mean of batch means and mean of rows) and accuracy of every run."""
    r = epoch_rows(_clean(spark, base_dir, ["batch_id"]))
    b = r.groupBy(*GROUP, "batch_id").agg(F.count(F.lit(1)).alias("bn"), F.sum("loss").alias("bl"),
                                          F.sum("hit").alias("bh"))
    return b.groupBy(*GROUP).agg(
        F.sum("bn").alias("n_rows"), F.count(F.lit(1)).alias("n_batches"),
        F.avg(F.col("bl") / F.col("bn")).alias("batch_mean_loss"),
        (F.sum("bl") / F.sum("bn")).alias("row_mean_loss"),
        (F.sum("bh") / F.sum("bn")).alias("accuracy"))


def accuracy_by_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test accuracy per difficulty slice and overall, per run and epoch."""
    d = mx.multiclass_rows(_clean(spark, base_dir, ["slice"]))
    d = d.filter((F.col("split") == "test") & F.col("slice").isNotNull())
    g = d.groupingSets([["run_id", "epoch", "slice"], ["run_id", "epoch"]], "run_id", "epoch", "slice").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("pred") == F.col("label")).cast("double")).alias("accuracy"),
        F.grouping("slice").alias("_g"))
    return g.select("run_id", "epoch", F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("slice")).alias("slice"),
                    "n", "accuracy")


def logit_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clipped cross-entropy gradient per logit, divided by the batch's row count."""
    d = mx.multiclass_rows(_clean(spark, base_dir, ["batch_id"]))
    nb = F.count(F.lit(1)).over(Window.partitionBy(*GROUP, "batch_id"))
    d = d.withColumn("nb", nb)
    res = F.transform(ax.softmax(F.col("z"), F.col("lse")), lambda p, j: F.least(F.lit(1.0), F.greatest(
        F.lit(-1.0), (p - F.when(j == F.col("label"), 1.0).otherwise(0.0)) / F.col("nb"))))
    return d.select("run_id", "epoch", "example_id", "split", res.alias("residuals"))


def softmax_probs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class probabilities of every multiclass row."""
    d = _clean(spark, base_dir, []).filter(F.col("width") >= 2)
    d = d.withColumn("_m", F.array_max("z")).withColumn("lse", ax.log_sum_exp(F.col("z"), F.col("_m")))
    return d.select("run_id", "epoch", "example_id", ax.softmax(F.col("z"), F.col("lse")).alias("probs"))


def activations(spark: SparkSession, base_dir: str) -> DataFrame:
    """ReLU, leaky ReLU, sigmoid and tanh of every row's logits."""
    d = _clean(spark, base_dir, [])
    return d.select("run_id", "epoch", "example_id", ax.relu(F.col("z")).alias("relu"),
                    ax.leaky_relu(F.col("z")).alias("leaky"), ax.sigmoid_all(F.col("z")).alias("sigmoid"),
                    ax.tanh_all(F.col("z")).alias("tanh"))


def top_methods(spark: SparkSession, base_dir: str, marker: str = "_imbalanced_", k: int = 3) -> DataFrame:
    """The k imbalanced-data runs with the best test F1 at their last epoch with test rows."""
    d = _clean(spark, base_dir, []).filter(F.col("run_id").contains(marker) & (F.col("split") == "test"))
    c = mx.confusion(mx.binary_rows(d), ["run_id", "epoch"])
    last = c.groupBy("run_id").agg(F.max(F.struct("epoch", "f1")).alias("s")).select(
        "run_id", "s.epoch", "s.f1")
    top = last.orderBy(F.desc("f1"), F.asc("run_id")).limit(k)
    return top.select((F.row_number().over(Window.orderBy(F.desc("f1"), F.asc("run_id")))).cast("int").alias("rank"),
                      "run_id", "epoch", "f1")


def approx_distinct_examples(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct examples per run, all rows included."""
    return (read_table(spark, base_dir, "predictions").groupBy("run_id")
            .agg(F.approx_count_distinct("example_id", rsd).alias("distinct_est")))


# ---------------------------------------------------------------- reference SQL

CLEAN_PREDICTIONS_SQL = """
SELECT run_id, epoch, example_id, any_value(split) AS split, any_value(label) AS label,
       CAST(any_value(logits) AS DOUBLE[]) AS z, len(any_value(logits)) AS width,
       any_value(batch_id) AS batch_id, any_value(slice) AS slice,
       any_value(label_b) AS label_b, any_value(lam) AS lam
FROM predictions
WHERE label IS NOT NULL AND logits IS NOT NULL
  AND NOT coalesce(list_bool_or(list_transform(logits, lambda x: isnan(x))), false)
GROUP BY run_id, epoch, example_id
"""

BINARY_ROWS_SQL = f"""
SELECT *, z[1] AS z0, 1.0 / (1.0 + exp(-z[1])) AS p FROM ({CLEAN_PREDICTIONS_SQL}) WHERE width = 1
"""

MULTICLASS_ROWS_SQL = f"""
SELECT *, list_position(z, list_max(z)) - 1 AS pred,
       list_max(z) + ln(list_sum(list_transform(z, lambda x: exp(x - list_max(z))))) AS lse
FROM ({CLEAN_PREDICTIONS_SQL}) WHERE width >= 2 AND label >= 0 AND label < width
"""

REGRESSION_ERRORS_SQL = f"""
SELECT run_id, epoch, split, count(*) AS n, avg((p - label) ^ 2) AS mse, avg(abs(p - label)) AS mae,
       avg((p - label) ^ 2) / 2 AS half_mse, sqrt(avg((p - label) ^ 2)) AS rmse,
       1 - sum((p - label) ^ 2) / nullif(var_pop(label::DOUBLE) * count(*), 0) AS r2
FROM ({BINARY_ROWS_SQL}) GROUP BY ALL
"""

BINARY_ACCURACY_SQL = f"""
SELECT run_id, epoch, split, count(*) AS n,
       avg(CASE WHEN (CASE WHEN p > 0.5 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({BINARY_ROWS_SQL}) GROUP BY ALL
"""

MULTICLASS_ACCURACY_SQL = f"""
SELECT run_id, epoch, split, count(*) AS n, avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) AS error
FROM ({MULTICLASS_ROWS_SQL}) GROUP BY ALL
"""

CONFUSION_METRICS_SQL = f"""
WITH c AS (
  SELECT run_id, epoch, split,
         count(*) FILTER (WHERE p >= 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE p < 0.5 AND label <> 1) AS tn,
         count(*) FILTER (WHERE p >= 0.5 AND label <> 1) AS fp, count(*) FILTER (WHERE p < 0.5 AND label = 1) AS fn
  FROM ({BINARY_ROWS_SQL}) GROUP BY ALL),
r AS (SELECT *, coalesce((tp + tn)::DOUBLE / nullif(tp + tn + fp + fn, 0), 0) AS accuracy,
             coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
             coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall FROM c)
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM r
"""

THRESHOLD_CURVE_SQL = f"""
WITH r AS (SELECT run_id, epoch, split, label, CASE WHEN z0 = 0 THEN 0 ELSE z0 END AS z
           FROM ({BINARY_ROWS_SQL}) WHERE label IN (0, 1)),
h AS (SELECT run_id, epoch, split, z, count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS n FROM r GROUP BY ALL),
c AS (SELECT *, sum(p) OVER down AS tp, sum(n) OVER down AS fp, sum(p) OVER g AS ap, sum(n) OVER g AS an
      FROM h WINDOW down AS (PARTITION BY run_id, epoch, split ORDER BY z DESC), g AS (PARTITION BY run_id, epoch, split))
SELECT run_id, epoch, split, CAST(z AS FLOAT) AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(an - fp AS BIGINT) AS tn, CAST(ap - tp AS BIGINT) AS fn, tp / (tp + fp) AS precision,
       CASE WHEN ap = 0 THEN 0 ELSE tp / ap END AS recall, 2 * tp / (ap + tp + fp) AS f1,
       CASE WHEN an = 0 THEN 0 ELSE fp / an END AS fpr,
       sum(n * (tp - p / 2)) OVER (PARTITION BY run_id, epoch, split) / nullif(ap * an, 0) AS auc
FROM c
"""

BINARY_LOG_LOSS_SQL = f"""
SELECT run_id, epoch, split, count(*) AS n,
       avg(greatest(z0, 0) - z0 * label + ln(1 + exp(-abs(z0)))) AS log_loss
FROM ({BINARY_ROWS_SQL}) GROUP BY ALL
"""

CROSS_ENTROPY_SQL = f"""
SELECT run_id, epoch, split, count(*) AS n, avg(lse - z[label + 1]) AS cross_entropy
FROM ({MULTICLASS_ROWS_SQL}) GROUP BY ALL
"""

MIXED_LABEL_METRICS_SQL = f"""
WITH r AS (
  SELECT *, lam IS NOT NULL AND label_b IS NOT NULL AS mixed,
         lse - z[label + 1] AS ce_a, lse - z[label_b + 1] AS ce_b FROM ({MULTICLASS_ROWS_SQL})),
g AS (
  SELECT run_id, epoch, split, count(*) AS n, count(*) FILTER (WHERE mixed) AS n_mixed,
         avg(CASE WHEN mixed THEN lam * ce_a + (1 - lam) * ce_b ELSE ce_a END) AS loss,
         avg(CASE WHEN mixed THEN lam * (pred = label)::INT + (1 - lam) * (pred = label_b)::INT
                  ELSE (pred = label)::INT END) AS accuracy
  FROM r GROUP BY ALL)
SELECT * FROM g WHERE run_id IN (SELECT run_id FROM g GROUP BY run_id HAVING sum(n_mixed) > 0)
"""

_ENTROPY_SQL = f"""
SELECT *, -list_sum(list_transform(z, lambda x: exp(x - lse) * ln(exp(x - lse) + 1e-10))) AS ent
FROM ({MULTICLASS_ROWS_SQL})
"""

PREDICTION_ENTROPY_SQL = f"""
SELECT run_id, epoch, split, count(*) AS n_batches, avg(be) AS entropy
FROM (SELECT run_id, epoch, split, batch_id, avg(ent) AS be FROM ({_ENTROPY_SQL}) GROUP BY ALL)
GROUP BY ALL
"""

EPOCH_SUMMARY_SQL = f"""
WITH r AS (
  SELECT run_id, epoch, split, batch_id, greatest(z0, 0) - z0 * label + ln(1 + exp(-abs(z0))) AS loss,
         ((CASE WHEN p > 0.5 THEN 1 ELSE 0 END) = label)::INT AS hit FROM ({BINARY_ROWS_SQL})
  UNION ALL
  SELECT run_id, epoch, split, batch_id, lse - z[label + 1], (pred = label)::INT FROM ({MULTICLASS_ROWS_SQL})),
b AS (SELECT run_id, epoch, split, batch_id, count(*) AS bn, sum(loss) AS bl, sum(hit) AS bh FROM r GROUP BY ALL)
SELECT run_id, epoch, split, CAST(sum(bn) AS BIGINT) AS n_rows, count(*) AS n_batches,
       avg(bl / bn) AS batch_mean_loss, sum(bl) / sum(bn) AS row_mean_loss, sum(bh) / sum(bn) AS accuracy
FROM b GROUP BY ALL
"""

ACCURACY_BY_SLICE_SQL = f"""
WITH r AS (SELECT * FROM ({MULTICLASS_ROWS_SQL}) WHERE split = 'test' AND slice IS NOT NULL)
SELECT run_id, epoch, slice, count(*) AS n, avg((pred = label)::INT::DOUBLE) AS accuracy FROM r GROUP BY ALL
UNION ALL
SELECT run_id, epoch, 'all', count(*), avg((pred = label)::INT::DOUBLE) FROM r GROUP BY ALL
"""

LOGIT_RESIDUALS_SQL = f"""
SELECT run_id, epoch, example_id, split,
       list_transform(z, lambda x, j: least(1.0, greatest(-1.0,
           (exp(x - lse) - CASE WHEN j - 1 = label THEN 1.0 ELSE 0.0 END) / nb))) AS residuals
FROM (SELECT *, count(*) OVER (PARTITION BY run_id, epoch, split, batch_id) AS nb FROM ({MULTICLASS_ROWS_SQL}))
"""

SOFTMAX_PROBS_SQL = f"""
SELECT run_id, epoch, example_id, list_transform(z, lambda x: exp(x - lse)) AS probs
FROM (SELECT *, list_max(z) + ln(list_sum(list_transform(z, lambda x: exp(x - list_max(z))))) AS lse
      FROM ({CLEAN_PREDICTIONS_SQL}) WHERE width >= 2)
"""

ACTIVATIONS_SQL = f"""
SELECT run_id, epoch, example_id, list_transform(z, lambda x: greatest(x, 0.0)) AS relu,
       list_transform(z, lambda x: CASE WHEN x >= 0 THEN x ELSE 0.01 * x END) AS leaky,
       list_transform(z, lambda x: 1.0 / (1.0 + exp(-x))) AS sigmoid,
       list_transform(z, lambda x: tanh(x)) AS tanh
FROM ({CLEAN_PREDICTIONS_SQL})
"""

TOP_METHODS_SQL = f"""
WITH c AS (SELECT * FROM ({CONFUSION_METRICS_SQL}) WHERE split = 'test' AND run_id LIKE '%\\_imbalanced\\_%' ESCAPE '\\'),
l AS (SELECT run_id, max(epoch) AS epoch FROM c GROUP BY run_id),
f AS (SELECT c.run_id, c.epoch, c.f1 FROM c JOIN l USING (run_id, epoch))
SELECT CAST(row_number() OVER (ORDER BY f1 DESC, run_id) AS INTEGER) AS rank, run_id, epoch, f1
FROM f ORDER BY f1 DESC, run_id LIMIT 3
"""
