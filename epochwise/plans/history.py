"""Run-history jobs: clean histories, catalogues, comparisons, stopping rules,
replayed batch-size policies, gradient noise and search-trial tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epochwise.operators import history as hx
from epochwise.operators import metrics as mx
from epochwise.plans._io import write_csv, write_parquet
from epochwise.plans.evaluation import entropy_rows
from epochwise.sources.delimited import read_delimited
from epochwise.sources.tables import read_table
from epochwise.sources.versioned import load_version, publish, read_buckets, write_buckets

EPOCH_METRICS_SCHEMA = ("source_file string, epoch int, train_loss double, test_loss double, "
                        "train_accuracy double, test_accuracy double, batch_size double, "
                        "file_modified_at timestamp")


def history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean history table over all metric rows."""
    return hx.clean_history(read_table(spark, base_dir, "epoch_metrics"))


def run_metrics_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean history: restarted runs resolved, accuracies as fractions.

    With ``out_dir`` the table is written as Parquet partitioned by run and as
    per-run CSV files with a header; both overwrite atomically, so a rerun after
    a stop leaves neither partial nor duplicated rows.
    """
    h = history(spark, base_dir)
    write_parquet(h, out_dir, "history", ["run_id"])
    write_csv(h, out_dir, "history_csv", ["run_id"])
    return h


#: Rows that a bucket of the stored history is meant to hold.
BUCKET_ROWS = 1_000_000


def _bucketed(run_id, buckets: int):
    return F.pmod(F.xxhash64(run_id), F.lit(buckets)).cast("int")


def store_history(raw: DataFrame, table_dir: str, bucket_rows: int = BUCKET_ROWS) -> None:
    """Make the raw metric rows the whole content of the stored history table at ``table_dir``.

    Rows keep their winner-ordering fields and are laid out in hash buckets of run_id, so
    a later merge rewrites only the buckets it touches.
    """
    buckets = raw.count() // bucket_rows + 1
    winners = hx.history_winners(raw).withColumn("bucket", _bucketed("run_id", buckets)).repartition("bucket")
    spark = raw.sparkSession
    publish(spark, table_dir, write_buckets(winners, table_dir, load_version(spark, table_dir), buckets))


def merge_history(spark: SparkSession, table_dir: str, raw_increment: DataFrame,
                  bucket_rows: int = BUCKET_ROWS) -> None:
    """Upsert newly arrived metric rows into the stored history table.

    The increment is cleaned with the history's winner rule; per (run_id, epoch) the stored
    row and the increment's row compete under the same rule, so a later file replaces, an
    absent pair is inserted and re-applying an increment changes nothing.  Only the buckets
    the increment touches are read and written anew.  Once buckets hold four times the rows
    they should, the merge spreads the table over more of them.

    The merge takes effect in one step at its end: a stop before leaves the table as it was.
    Of two merges at the same time, the later one raises FileExistsError and can be repeated.
    """
    before = load_version(spark, table_dir)
    if before is None:
        return store_history(raw_increment, table_dir, bucket_rows)
    stored_rows = sum(before.rows.values())
    if stored_rows > 4 * bucket_rows * before.buckets:
        buckets, touched = stored_rows // bucket_rows + 1, None
    else:
        buckets = before.buckets
        run_ids = raw_increment.select(hx.run_id_from_path(F.col("source_file")).alias("run_id"))
        touched = [r["bucket"] for r in run_ids.select(_bucketed("run_id", buckets).alias("bucket")).distinct().collect()]
        if not touched:
            return
    both = read_buckets(spark, table_dir, before, touched).unionByName(hx.history_winners(raw_increment))
    # The rows move once: a bucket's task also finds its winners.
    merged = (both.withColumn("bucket", _bucketed("run_id", buckets)).repartition("bucket")
              .groupBy("bucket", "run_id", "epoch").agg(F.max("w").alias("w")))
    publish(spark, table_dir, write_buckets(merged, table_dir, before, buckets, touched))


def read_stored_history(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame:
    """The clean history held in a stored history table, now or in an earlier version."""
    return hx.history_rows(read_buckets(spark, table_dir, load_version(spark, table_dir, version)))


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read per-run history CSV files written by :func:`run_metrics_ingest`."""
    schema = ("epoch int, train_loss double, test_loss double, train_accuracy double, "
              "test_accuracy double, batch_size double, source_file string, run_id string")
    return spark.read.schema(schema).option("header", True).csv(path)


METRIC_FILE_SCHEMA = ("epoch int, train_loss double, test_loss double, train_accuracy double, "
                      "test_accuracy double, batch_size double")
METRIC_FILE_ENDING = "_metrics.csv"


def load_metric_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of all ``*_metrics.csv`` files at any depth below ``folder``.

    ``run_id`` is the file name without that ending and ``folder`` the path from ``folder``
    to the file, '' at the top.  Values keep the stated types, and files of one name in
    different folders all count.  Spark reports a file's path as an encoded address, so it
    is decoded before it is cut.
    """
    rows = read_delimited(spark, folder, METRIC_FILE_SCHEMA, ",", recursiveFileLookup=True,
                          pathGlobFilter=f"*{METRIC_FILE_ENDING}")
    # A plus sign is plain in an address, but the decoder would turn it into a blank.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    inner = path.substr(F.instr(path, root) + F.lit(len(root)), F.length(path))
    name = F.substring_index(inner, "/", -1)
    return rows.select(name.substr(F.lit(1), F.length(name) - len(METRIC_FILE_ENDING)).alias("run_id"),
                       F.regexp_replace(inner, "/?[^/]*$", "").alias("folder"), *rows.columns)


def _field(name: str):
    return lambda x: x[name].cast("double")


def metric_arrays_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One epoch-ordered array per run and metric."""
    h = history(spark, base_dir)
    s = h.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("epoch", *hx.METRICS))).alias("s"))
    out = s.select("run_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.transform("s", lambda x: x["epoch"]).alias("epochs"),
                 F.transform("s", _field(m)).alias("metric_values"))
        for m in hx.METRICS])).alias("r")).select("run_id", "r.*")
    write_parquet(out, out_dir, "metric_arrays")
    return out


def run_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run with exercise, run number, dataset and strategy parsed from its id."""
    raw = read_table(spark, base_dir, "epoch_metrics").select("source_file", "epoch")
    d = raw.withColumn("run_id", hx.run_id_from_path(F.col("source_file")))
    g = d.groupBy("run_id").agg(F.count_distinct("epoch").alias("n_epochs"),
                                F.count_distinct("source_file").alias("n_files"))
    return g.select("run_id", *hx.parse_run_id(F.col("run_id")), "n_epochs", "n_files")


def early_stop_target(spark: SparkSession, base_dir: str, threshold: float = 0.9) -> DataFrame:
    """First epoch per run whose test accuracy reaches the threshold."""
    h = history(spark, base_dir)
    ok = hx.finite(F.col("test_accuracy")) & (F.col("test_accuracy") >= threshold)
    return h.groupBy("run_id").agg(F.min(F.when(ok, F.col("epoch"))).alias("target_epoch"))


def best_epoch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest epoch with the run's highest test accuracy (none unless it exceeds 0)."""
    h = history(spark, base_dir)
    ok = F.col("test_accuracy").isNotNull() & ~F.isnan("test_accuracy")
    g = h.groupBy("run_id").agg(F.max(F.when(ok, F.struct(F.col("test_accuracy"), -F.col("epoch")))).alias("b"))
    has = F.col("b.test_accuracy") > 0
    return g.select("run_id", F.when(has, -F.col("b.col2")).cast("int").alias("best_epoch"),
                    F.when(has, F.col("b.test_accuracy")).alias("best_accuracy"))


def batch_size_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each epoch's batch size and test accuracy beside the run's smallest and largest size."""
    h = history(spark, base_dir)
    w = Window.partitionBy("run_id")
    return h.select("run_id", "epoch", "batch_size", "test_accuracy",
                    F.min("batch_size").over(w).alias("min_batch_size"),
                    F.max("batch_size").over(w).alias("max_batch_size"))


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return history(spark, base_dir).select("*", *hx.parse_run_id(F.col("run_id")))


def compare_runs(spark: SparkSession, base_dir: str, pattern: str = "gns",
                 metric: str = "test_accuracy") -> DataFrame:
    """One metric by epoch for runs whose strategy contains ``pattern`` (any case)."""
    d = _runs(spark, base_dir).filter(F.lower("strategy").contains(pattern.lower()))
    return d.select("run_id", "epoch", "dataset", "strategy", F.col(metric).alias("value"))


def related_runs(spark: SparkSession, base_dir: str, run_id: str = "6.1_digits_gns") -> DataFrame:
    """Other runs sharing the given run's dataset or strategy, each once."""
    runs = (read_table(spark, base_dir, "epoch_metrics").select(hx.run_id_from_path(F.col("source_file")).alias("run_id"))
            .distinct().select("run_id", *hx.parse_run_id(F.col("run_id"))))
    me = runs.filter(F.col("run_id") == run_id).select("dataset", "strategy").first()
    if me is None:
        return runs.limit(0).select("run_id", F.lit(False).alias("shares_dataset"), F.lit(False).alias("shares_strategy"))
    sd = F.col("dataset") == F.lit(me["dataset"])
    ss = F.col("strategy") == F.lit(me["strategy"])
    return runs.filter((sd | ss) & (F.col("run_id") != run_id)).select(
        "run_id", sd.alias("shares_dataset"), ss.alias("shares_strategy"))


PIVOT_STRATEGIES = ["fixed", "linear", "exponential", "cyclical"]


def pivot_metrics(spark: SparkSession, base_dir: str, exercise: int = 6) -> DataFrame:
    """Mean test loss and accuracy by epoch, one column pair per batch-size strategy."""
    d = _runs(spark, base_dir).filter((F.col("exercise") == exercise) & F.col("strategy").isin(PIVOT_STRATEGIES))
    p = d.groupBy("epoch").pivot("strategy", PIVOT_STRATEGIES).agg(
        F.avg("test_loss").alias("loss"), F.avg("test_accuracy").alias("accuracy"))
    return p.select("epoch", *[f"{s}_{m}" for s in PIVOT_STRATEGIES for m in ("loss", "accuracy")])


def early_stop_patience(spark: SparkSession, base_dir: str, patience: int = 5) -> DataFrame:
    """Where patience-based early stopping on test loss fires in every run."""
    return hx.patience_stop(history(spark, base_dir), "test_loss", patience)


def _history_policy(spark, base_dir, policy):
    h = history(spark, base_dir).select("run_id", "epoch", F.col("train_loss").alias("signal"))
    return hx.replay_policy(h, policy)


def policy_loss_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch sizes of the loss-difference policy replayed on every run."""
    return _history_policy(spark, base_dir, "loss_delta")


def policy_loss_ema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch sizes of the moving-average loss policy replayed on every run."""
    return _history_policy(spark, base_dir, "loss_ema")


def policy_loss_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch sizes of the loss-variance policy replayed on every run."""
    return _history_policy(spark, base_dir, "loss_variance")


def gradient_noise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient noise scale per (run, epoch) from distinct, NaN-free micro-batch gradients."""
    raw = read_table(spark, base_dir, "grad_samples")
    d = raw.groupBy("run_id", "epoch", "micro_batch").agg(F.any_value("grad").alias("grad"))
    epochs = d.select("run_id", "epoch").distinct()
    ok = d.filter(~F.exists("grad", lambda x: F.isnan(x)))
    per_param = (ok.select("run_id", "epoch", F.posexplode("grad").alias("p", "x"))
                 .groupBy("run_id", "epoch", "p")
                 .agg(F.avg("x").alias("g"), F.var_samp("x").alias("v"), F.count(F.lit(1)).alias("m")))
    per_epoch = per_param.groupBy("run_id", "epoch").agg(
        F.max("m").alias("m"), F.avg("v").alias("v"), F.sum(F.col("g") * F.col("g")).alias("gsq"))
    raw_gns = F.when((F.col("m") >= 2) & (F.col("gsq") >= 1e-8), F.col("v") / F.col("gsq"))
    e = epochs.join(per_epoch, ["run_id", "epoch"], "left").withColumn("raw", raw_gns)
    w = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, 0)
    return e.select("run_id", "epoch", F.coalesce(F.col("m"), F.lit(0)).cast("bigint").alias("m"),
                    F.coalesce(F.last("raw", ignorenulls=True).over(w), F.lit(1.0)).alias("gns"))


def gradient_noise_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per-parameter gradient variance over the squared norm of the mean gradient."""
    return gradient_noise(spark, base_dir)


def policy_gradient_noise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch sizes of the gradient-noise policy replayed on logged gradients."""
    g = gradient_noise(spark, base_dir).select("run_id", "epoch", F.col("gns").alias("signal"))
    return hx.replay_policy(g, "gradient_noise")


def policy_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch sizes of the confidence policy driven by each epoch's mean train entropy."""
    raw = read_table(spark, base_dir, "predictions")
    d = mx.multiclass_rows(mx.clean_predictions(raw, ["split", "label", "logits", "batch_id"]))
    d = entropy_rows(d.filter(F.col("split") == "train"))
    b = d.groupBy("run_id", "epoch", "batch_id").agg(F.avg("ent").alias("be"))
    s = b.groupBy("run_id", "epoch").agg(F.avg("be").alias("signal"))
    return hx.replay_policy(s, "confidence")


# ---------------------------------------------------------------- search trials

def distinct_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_table(spark, base_dir, "trials")
    cols = [c for c in raw.columns if c not in ("study_id", "trial")]
    return raw.groupBy("study_id", "trial").agg(*[F.any_value(c).alias(c) for c in cols])


def running_best_trial(spark: SparkSession, base_dir: str, bucket: int = 4096) -> DataFrame:
    """Best counting trial so far in every study (lowest value, ties to the smaller trial).

    The running minimum is computed per block of ``bucket`` trials plus a prefix
    minimum over the small per-block table, so a study with most of the trials
    is still spread over many tasks.
    """
    d = distinct_trials(spark, base_dir)
    counting = (F.col("state") == "COMPLETE") & F.col("value").isNotNull()
    cand = F.when(counting, F.struct(F.col("value").alias("v"), F.col("trial").alias("t"),
                                     F.col("learn_rate").alias("lr"), F.col("optimizer").alias("o")))
    d = d.withColumn("c", cand).withColumn("bk", F.expr(f"trial div {bucket}"))
    blocks = d.groupBy("study_id", "bk").agg(F.min("c").alias("bc"))
    pw = Window.partitionBy("study_id").orderBy("bk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("prev", F.min("bc").over(pw)).drop("bc")
    iw = Window.partitionBy("study_id", "bk").orderBy("trial").rowsBetween(Window.unboundedPreceding, 0)
    r = d.join(blocks, ["study_id", "bk"]).withColumn("best", F.least(F.col("prev"), F.min("c").over(iw)))
    return r.select("study_id", "trial", F.col("best.t").alias("best_trial"), F.col("best.v").alias("best_value"),
                    F.col("best.lr").alias("best_learn_rate"), F.col("best.o").alias("best_optimizer"))


def trial_side_tracking(spark: SparkSession, base_dir: str, start_side: int = 28) -> DataFrame:
    """Image side after each trial's conv and pooling layers, and whether every pool fit."""
    d = distinct_trials(spark, base_dir)
    init = F.struct(F.lit(start_side).alias("side"), F.lit(True).alias("ok"))

    def layer(acc, c):
        pooled = c["pool_type"] != F.lit("none")
        k = c["pool_kernel_size"]
        fits = k <= acc["side"]
        side = F.when(pooled, F.floor(acc["side"] / k).cast("int")).otherwise(acc["side"])
        return F.struct(side.alias("side"), (acc["ok"] & (~pooled | fits)).alias("ok"))

    f = d.select("study_id", "trial", "value", F.aggregate("conv", init, layer).alias("f"))
    return f.select("study_id", "trial", F.col("f.side").alias("final_side"), F.col("f.ok").alias("feasible"),
                    F.coalesce(F.col("value") == F.lit(float("inf")), F.lit(False)).alias("recorded_infinite"))


def batch_size_schedules(spark: SparkSession, base_dir: str, epochs: int = 12) -> DataFrame:
    """Linear, exponential and cyclical batch sizes per epoch and the batches they cut."""
    n = read_table(spark, base_dir, "specimens").select("specimen_id").distinct().count()
    e = spark.range(epochs).select(F.col("id").cast("int").alias("epoch"))
    p = F.col("epoch") % 10
    cyc = F.when(p <= 5, F.floor(F.lit(16) + F.lit(496) * p / 5)).otherwise(F.floor(F.lit(16) + F.lit(496) * (10 - p) / 5))
    sizes = e.select("epoch", F.explode(F.array(
        F.struct(F.lit("linear").alias("policy"), (F.lit(64) + 8 * F.col("epoch")).cast("double").alias("raw")),
        F.struct(F.lit("exponential").alias("policy"), F.floor(F.lit(64) * F.pow(F.lit(1.2), F.col("epoch"))).cast("double").alias("raw")),
        F.struct(F.lit("cyclical").alias("policy"), cyc.cast("double").alias("raw")))).alias("s"))
    b = F.least(F.lit(512), F.greatest(F.lit(16), F.col("s.raw"))).cast("int")
    out = sizes.select(F.col("s.policy").alias("policy"), "epoch", b.alias("batch_size"))
    nb = F.expr(f"CAST(({n} + batch_size - 1) div batch_size AS BIGINT)")
    return out.withColumn("n_batches", nb).withColumn(
        "last_batch_rows", (F.lit(n) - (F.col("n_batches") - 1) * F.col("batch_size")).cast("bigint"))


# ---------------------------------------------------------------- reference SQL

CLEAN_HISTORY_SQL = """
WITH d AS (SELECT *, regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '_metrics\\.csv$', '') AS run_id
           FROM epoch_metrics),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY file_modified_at DESC, source_file DESC) AS rn
      FROM d)
SELECT run_id, epoch, train_loss, test_loss,
       CASE WHEN run_id LIKE '10.%' THEN train_accuracy / 100 ELSE train_accuracy END AS train_accuracy,
       CASE WHEN run_id LIKE '10.%' THEN test_accuracy / 100 ELSE test_accuracy END AS test_accuracy,
       batch_size, source_file
FROM r WHERE rn = 1
"""

RUN_METRICS_INGEST_SQL = CLEAN_HISTORY_SQL

RUN_CATALOG_SQL = """
WITH d AS (SELECT regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '_metrics\\.csv$', '') AS run_id,
                  source_file, epoch FROM epoch_metrics)
SELECT run_id,
       CAST(regexp_extract(run_id, '^(\\d+)\\.(\\d+)_([^_]*)_(.*)$', 1) AS INTEGER) AS exercise,
       CAST(regexp_extract(run_id, '^(\\d+)\\.(\\d+)_([^_]*)_(.*)$', 2) AS BIGINT) AS run_no,
       regexp_extract(run_id, '^(\\d+)\\.(\\d+)_([^_]*)_(.*)$', 3) AS dataset,
       regexp_extract(run_id, '^(\\d+)\\.(\\d+)_([^_]*)_(.*)$', 4) AS strategy,
       count(DISTINCT epoch) AS n_epochs, count(DISTINCT source_file) AS n_files
FROM d GROUP BY run_id
"""

_RUNS_SQL = f"""
SELECT h.*, regexp_extract(run_id, '^(\\d+)\\.(\\d+)_([^_]*)_(.*)$', 3) AS dataset,
       regexp_extract(run_id, '^(\\d+)\\.(\\d+)_([^_]*)_(.*)$', 4) AS strategy,
       CAST(regexp_extract(run_id, '^(\\d+)\\.(\\d+)_([^_]*)_(.*)$', 1) AS INTEGER) AS exercise
FROM ({CLEAN_HISTORY_SQL}) h
"""

METRIC_ARRAYS_EXPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT run_id, '{m}' AS metric, list(epoch ORDER BY epoch) AS epochs, "
    f"list(CAST({m} AS DOUBLE) ORDER BY epoch) AS metric_values FROM ({CLEAN_HISTORY_SQL}) GROUP BY run_id"
    for m in hx.METRICS)

EARLY_STOP_TARGET_SQL = f"""
SELECT run_id, min(epoch) FILTER (WHERE test_accuracy >= 0.9 AND NOT isnan(test_accuracy)
                                  AND NOT isinf(test_accuracy)) AS target_epoch
FROM ({CLEAN_HISTORY_SQL}) GROUP BY run_id
"""

BEST_EPOCH_SQL = f"""
WITH h AS (SELECT * FROM ({CLEAN_HISTORY_SQL})),
m AS (SELECT run_id, max(test_accuracy) FILTER (WHERE NOT isnan(test_accuracy)) AS best FROM h GROUP BY run_id)
SELECT m.run_id,
       CASE WHEN m.best > 0 THEN (SELECT min(epoch) FROM h WHERE h.run_id = m.run_id AND h.test_accuracy = m.best)
       END AS best_epoch,
       CASE WHEN m.best > 0 THEN m.best END AS best_accuracy
FROM m
"""

BATCH_SIZE_PROFILE_SQL = f"""
SELECT run_id, epoch, batch_size, test_accuracy, min(batch_size) OVER (PARTITION BY run_id) AS min_batch_size,
       max(batch_size) OVER (PARTITION BY run_id) AS max_batch_size
FROM ({CLEAN_HISTORY_SQL})
"""

COMPARE_RUNS_SQL = f"""
SELECT run_id, epoch, dataset, strategy, test_accuracy AS value
FROM ({_RUNS_SQL}) WHERE contains(lower(strategy), 'gns')
"""

RELATED_RUNS_SQL = f"""
WITH r AS (SELECT DISTINCT run_id, dataset, strategy FROM ({_RUNS_SQL})),
me AS (SELECT dataset, strategy FROM r WHERE run_id = '6.1_digits_gns')
SELECT r.run_id, r.dataset = me.dataset AS shares_dataset, r.strategy = me.strategy AS shares_strategy
FROM r, me WHERE (r.dataset = me.dataset OR r.strategy = me.strategy) AND r.run_id <> '6.1_digits_gns'
"""

PIVOT_METRICS_SQL = f"""
WITH r AS (SELECT * FROM ({_RUNS_SQL}) WHERE exercise = 6 AND strategy IN ('fixed', 'linear', 'exponential', 'cyclical'))
SELECT epoch, {', '.join(f"avg(test_loss) FILTER (WHERE strategy = '{s}') AS {s}_loss, avg(test_accuracy) FILTER (WHERE strategy = '{s}') AS {s}_accuracy" for s in PIVOT_STRATEGIES)}
FROM r GROUP BY epoch
"""

RUNNING_BEST_TRIAL_SQL = """
WITH d AS (SELECT study_id, trial, any_value(state) AS state, any_value(value) AS value,
                  any_value(learn_rate) AS learn_rate, any_value(optimizer) AS optimizer FROM trials GROUP BY ALL),
c AS (SELECT d.*, CASE WHEN state = 'COMPLETE' AND value IS NOT NULL
                       THEN {'v': value, 't': trial, 'lr': learn_rate, 'o': optimizer} END AS s FROM d),
r AS (SELECT study_id, trial, min(s) OVER (PARTITION BY study_id ORDER BY trial
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b FROM c)
SELECT study_id, trial, b.t AS best_trial, b.v AS best_value, b.lr AS best_learn_rate, b.o AS best_optimizer FROM r
"""

GRADIENT_NOISE_SCALE_SQL = """
WITH d AS (SELECT run_id, epoch, micro_batch, any_value(grad) AS grad FROM grad_samples GROUP BY ALL),
e AS (SELECT DISTINCT run_id, epoch FROM d),
ok AS (SELECT * FROM d WHERE NOT list_bool_or(list_transform(grad, lambda x: isnan(x)))),
p AS (SELECT run_id, epoch, k, avg(x) AS g, var_samp(x) AS v, count(*) AS m
      FROM (SELECT run_id, epoch, unnest(grad) AS x, generate_subscripts(grad, 1) AS k FROM ok) GROUP BY ALL),
pe AS (SELECT run_id, epoch, max(m) AS m, avg(v) AS v, sum(g * g) AS gsq FROM p GROUP BY ALL),
j AS (SELECT e.run_id, e.epoch, coalesce(pe.m, 0) AS m,
             CASE WHEN pe.m >= 2 AND pe.gsq >= 1e-8 THEN pe.v / pe.gsq END AS raw
      FROM e LEFT JOIN pe USING (run_id, epoch))
SELECT run_id, epoch, m, coalesce(last_value(raw IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY epoch
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1.0) AS gns FROM j
"""

BATCH_SIZE_SCHEDULES_SQL = """
WITH n AS (SELECT count(DISTINCT specimen_id) AS n FROM specimens),
e AS (SELECT CAST(range AS INTEGER) AS epoch FROM range(12)),
s AS (SELECT 'linear' AS policy, epoch, 64 + 8 * epoch AS raw FROM e
      UNION ALL SELECT 'exponential', epoch, floor(64 * pow(1.2, epoch)) FROM e
      UNION ALL SELECT 'cyclical', epoch, CASE WHEN epoch % 10 <= 5 THEN floor(16 + 496 * (epoch % 10) / 5)
                                              ELSE floor(16 + 496 * (10 - epoch % 10) / 5) END FROM e),
b AS (SELECT policy, epoch, CAST(least(512, greatest(16, raw)) AS INTEGER) AS batch_size FROM s)
SELECT policy, epoch, batch_size, CAST((n + batch_size - 1) // batch_size AS BIGINT) AS n_batches,
       CAST(n - ((n + batch_size - 1) // batch_size - 1) * batch_size AS BIGINT) AS last_batch_rows FROM b, n
"""
