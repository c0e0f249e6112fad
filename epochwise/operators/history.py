"""Per-run training histories: cleaning, run-id parsing and replayed per-epoch policies.

A run's history has one row per epoch, so a run's series is small even when
the run dominates the raw logs.  Sequential rules whose state depends on their
own output (batch-size policies, patience counters) are folds over the run's
epoch-ordered array with Spark's ``aggregate`` higher-order function; they run
JVM-side, one run per group, in parallel across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRICS = ["train_loss", "test_loss", "train_accuracy", "test_accuracy", "batch_size"]
RUN_ID_PATTERN = r"^(\d+)\.(\d+)_([^_]*)_(.*)$"


def run_id_from_path(path: Column) -> Column:
    """File name after the last '/', without the '_metrics.csv' suffix."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"_metrics\.csv$", "")


def parse_run_id(run_id: Column) -> list[Column]:
    """exercise, run_no, dataset (text up to the next '_') and strategy (the rest)."""
    return [F.regexp_extract(run_id, RUN_ID_PATTERN, 1).cast("int").alias("exercise"),
            F.regexp_extract(run_id, RUN_ID_PATTERN, 2).cast("bigint").alias("run_no"),
            F.regexp_extract(run_id, RUN_ID_PATTERN, 3).alias("dataset"),
            F.regexp_extract(run_id, RUN_ID_PATTERN, 4).alias("strategy")]


def clean_history(raw: DataFrame) -> DataFrame:
    """One row per (run_id, epoch) from raw metric-file rows.

    The row from the file modified last wins (then the greater path); copies
    count once.  Runs of exercise 10 log accuracy in percent and are rescaled.
    One hash aggregate with a struct maximum does the choice without a sort.
    """
    return history_rows(history_winners(raw))


def history_winners(raw: DataFrame) -> DataFrame:
    """(run_id, epoch, w): w is the winning raw row, ordered by file time then path.

    Keeping the ordering fields in ``w`` lets later increments be merged with
    the same rule (a struct maximum is associative and idempotent).
    """
    d = raw.withColumn("run_id", run_id_from_path(F.col("source_file")))
    return d.groupBy("run_id", "epoch").agg(
        F.max(F.struct("file_modified_at", "source_file", *METRICS)).alias("w"))


def history_rows(best: DataFrame) -> DataFrame:
    """Clean-history columns from winner rows; exercise-10 accuracies become fractions."""
    pct = F.col("run_id").startswith("10.")
    return best.select(
        "run_id", "epoch", "w.train_loss", "w.test_loss",
        F.when(pct, F.col("w.train_accuracy") / 100).otherwise(F.col("w.train_accuracy")).alias("train_accuracy"),
        F.when(pct, F.col("w.test_accuracy") / 100).otherwise(F.col("w.test_accuracy")).alias("test_accuracy"),
        "w.batch_size", "w.source_file")


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def epoch_series(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """(key, s) with s the epoch-ordered array of struct(epoch, v)."""
    return df.groupBy(key).agg(F.array_sort(F.collect_list(
        F.struct(F.col(order).alias("e"), F.col(value).cast("double").alias("v")))).alias("s"))


def _clamp(b: Column, lo: int = 16, hi: int = 512) -> Column:
    return F.least(F.lit(hi), F.greatest(F.lit(lo), b))


def replay_policy(signals: DataFrame, policy: str, start: int = 64, factor: int = 8,
                  alpha: float = 0.3, window: int = 5, min_window: int = 3,
                  noise_factor: float = 2.0, noise_threshold: float = 1.0) -> DataFrame:
    """Replay a batch-size policy over (run_id, epoch, signal) rows.

    Epoch 1 uses ``start``; the size of the next epoch is this size plus the
    policy's step, clamped to [16, 512].  A missing or non-finite signal steps 0
    and leaves the policy state unchanged.  Policies: 'loss_delta' (and
    'confidence'), 'loss_ema', 'loss_variance', 'gradient_noise'.
    """
    series = epoch_series(signals, "run_id", "epoch", "signal")
    init = F.struct(F.lit(start).alias("b"), F.lit(None).cast("double").alias("m"),
                    F.array().cast("array<double>").alias("win"),
                    F.array().cast("array<struct<epoch:int,batch_size:int>>").alias("out"))

    def step(acc, x):
        s, b, m, win = x["v"], acc["b"], acc["m"], acc["win"]
        ok = finite(s)
        out = F.concat(acc["out"], F.array(F.struct(x["e"].cast("int").alias("epoch"), b.alias("batch_size"))))
        if policy in ("loss_delta", "confidence"):
            nb = F.when(ok & m.isNotNull(), _clamp(b - F.lit(factor) * F.signum(s - m).cast("int"))).otherwise(b)
            nm = F.when(ok, s).otherwise(m)
            nwin = win
        elif policy == "loss_ema":
            nb = F.when(ok & m.isNotNull(), _clamp(b - F.lit(factor) * F.signum(s - m).cast("int"))).otherwise(b)
            nm = F.when(ok & m.isNull(), s).when(ok, F.lit(alpha) * s + F.lit(1 - alpha) * m).otherwise(m)
            nwin = win
        elif policy == "loss_variance":
            grown = F.concat(win, F.array(s))
            kept = F.when(F.size(grown) > window, F.slice(grown, -window, window)).otherwise(grown)
            # Rounding can give equal losses a tiny variance; their extremes are equal exactly.
            varies = F.array_max(kept) > F.array_min(kept)
            nwin = F.when(ok, kept).otherwise(win)
            nb = F.when(ok & (F.size(kept) >= min_window) & varies, _clamp(b - F.lit(factor))).otherwise(b)
            nm = m
        elif policy == "gradient_noise":
            grown = F.concat(win, F.array(s))
            kept = F.when(F.size(grown) > 3, F.slice(grown, -3, 3)).otherwise(grown)
            g = F.aggregate(kept, F.lit(0.0), lambda a, y: a + y) / F.size(kept)
            up = F.floor(b * F.lit(noise_factor)).cast("int")
            down = F.greatest(F.floor(b / F.lit(noise_factor)).cast("int"), F.lit(16))
            nb = F.when(ok, _clamp(F.when(g > noise_threshold, up)
                                   .when(g < noise_threshold / 2, down).otherwise(b))).otherwise(b)
            nwin = F.when(ok, kept).otherwise(win)
            nm = m
        else:
            raise ValueError(f"unknown policy {policy!r}")
        return F.struct(nb.cast("int").alias("b"), nm.alias("m"), nwin.alias("win"), out.alias("out"))

    folded = series.select("run_id", F.aggregate("s", init, step).alias("f"))
    return folded.select("run_id", F.inline("f.out"))


def patience_stop(history: DataFrame, value: str = "test_loss", patience: int = 5) -> DataFrame:
    """Where patience-based early stopping fires per run.

    An epoch improves when its finite value is strictly below the best so far;
    a counter resets on improvement and otherwise grows, and the run stops at the
    first epoch where it reaches ``patience``.  Returns best_epoch, best_loss (last
    improvement up to the stop), stop_epoch (NULL if never) and n_epochs.
    """
    series = epoch_series(history, "run_id", "epoch", value)
    init = F.struct(F.lit(None).cast("double").alias("best"), F.lit(None).cast("int").alias("best_epoch"),
                    F.lit(0).alias("c"), F.lit(None).cast("int").alias("stop"))

    def step(acc, x):
        s = x["v"]
        running = acc["stop"].isNull()
        imp = running & finite(s) & (acc["best"].isNull() | (s < acc["best"]))
        c = F.when(~running, acc["c"]).when(imp, F.lit(0)).otherwise(acc["c"] + 1)
        stop = F.when(running & (c >= patience), x["e"].cast("int")).otherwise(acc["stop"])
        return F.struct(F.when(imp, s).otherwise(acc["best"]).alias("best"),
                        F.when(imp, x["e"].cast("int")).otherwise(acc["best_epoch"]).alias("best_epoch"),
                        c.alias("c"), stop.alias("stop"))

    f = series.select("run_id", F.aggregate("s", init, step).alias("f"), F.size("s").cast("bigint").alias("n_epochs"))
    return f.select("run_id", F.col("f.best_epoch").alias("best_epoch"), F.col("f.best").alias("best_loss"),
                    F.col("f.stop").alias("stop_epoch"), "n_epochs")
