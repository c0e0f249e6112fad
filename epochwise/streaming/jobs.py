"""Streaming upserts of run histories, epoch accuracy, trial leaderboards and
early-stopping signals."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epochwise.functions import arrays as ax
from epochwise.operators import history as hx
from epochwise.operators import metrics as mx

EPOCH_METRICS_SCHEMA = ("source_file string, epoch int, train_loss double, test_loss double, "
                        "train_accuracy double, test_accuracy double, batch_size double, "
                        "file_modified_at timestamp")
PREDICTIONS_SCHEMA = ("run_id string, epoch int, batch_id int, example_id bigint, split string, label bigint, "
                      "logits array<float>, slice string, label_b bigint, lam double, logged_at timestamp, "
                      "received_at timestamp")
TRIALS_SCHEMA = ("study_id string, trial int, state string, value double, "
                 "conv array<struct<out_channels:int,kernel_size:int,pool_type:string,pool_kernel_size:int>>, "
                 "fc array<int>, dropout_rate double, learn_rate double, optimizer string, batch_size int, "
                 "num_epochs int, started_at timestamp, finished_at timestamp")


class ChangeLogSink:
    """foreachBatch sink: the batch's changed rows go to ``<table_dir>/batch=<id>``."""

    def __init__(self, table_dir: str):
        self.table_dir = table_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(self.table_dir, f"batch={batch_id}"))


def read_changelog(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame:
    """The current table: for each key, the row written by the latest micro-batch."""
    log = spark.read.parquet(table_dir)
    cols = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max(F.struct(F.col("batch"), *[F.col(c) for c in cols])).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def _source(spark: SparkSession, source_dir: str, schema: str, files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


#: Keys are kept for ever, so the state lives on disk and only a bounded part of it in memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _start(df: DataFrame, table_dir: str, checkpoint_dir: str, mode: str = "update") -> StreamingQuery:
    conf = df.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            conf.set(name, value)
        return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir)
                .foreachBatch(ChangeLogSink(table_dir)).trigger(availableNow=True).start())
    finally:  # the started query keeps its own copy of the settings
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


# ---------------------------------------------------------------- run histories

def start_history_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         files_per_trigger: int = 1) -> StreamingQuery:
    """Keep one winning row per (run_id, epoch) as metric rows arrive.

    The state store holds the current winner per key (latest file, then greater
    path); repeated and replayed rows cannot change a maximum, so they count once.
    """
    s = _source(spark, source_dir, EPOCH_METRICS_SCHEMA, files_per_trigger)
    s = s.withColumn("run_id", hx.run_id_from_path(F.col("source_file")))
    agg = s.groupBy("run_id", "epoch").agg(F.max(F.struct("file_modified_at", "source_file", *hx.METRICS)).alias("w"))
    return _start(agg, table_dir, checkpoint_dir)


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean history maintained by :func:`start_history_upsert`."""
    cur = read_changelog(spark, table_dir, ["run_id", "epoch"])
    pct = F.col("run_id").startswith("10.")
    return cur.select(
        "run_id", "epoch", "w.train_loss", "w.test_loss",
        F.when(pct, F.col("w.train_accuracy") / 100).otherwise(F.col("w.train_accuracy")).alias("train_accuracy"),
        F.when(pct, F.col("w.test_accuracy") / 100).otherwise(F.col("w.test_accuracy")).alias("test_accuracy"),
        "w.batch_size", "w.source_file")


# ---------------------------------------------------------------- epoch accuracy

def _row_hits(d: DataFrame) -> DataFrame:
    z = ax.as_doubles(F.col("logits"))
    width = F.size("logits")
    p = ax.sigmoid(F.get(z, 0))
    pred = ax.argmax(z)
    in_range = (F.col("label") >= 0) & (F.col("label") < width)
    hit = (F.when(width == 1, ((F.when(p > 0.5, 1).otherwise(0)) == F.col("label")).cast("int"))
           .when((width >= 2) & in_range, (pred == F.col("label")).cast("int")))
    return d.withColumn("hit", hit).filter(F.col("hit").isNotNull())


def start_epoch_accuracy(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         files_per_trigger: int = 1) -> StreamingQuery:
    """Per (run, epoch, split) row count and accuracy, however late rows arrive.

    Copies are dropped by key in the state store (no watermark: a re-sent row
    may come at any time and must still count once), then counts are updated.
    """
    s = _source(spark, source_dir, PREDICTIONS_SCHEMA, files_per_trigger)
    s = (s.filter(F.col("label").isNotNull() & F.col("logits").isNotNull())
         .filter(~F.exists("logits", lambda x: F.isnan(x)))
         .dropDuplicates(["run_id", "epoch", "example_id"]))
    agg = _row_hits(s).groupBy("run_id", "epoch", "split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("hit").alias("hits"))
    return _start(agg, table_dir, checkpoint_dir)


def read_epoch_accuracy(spark: SparkSession, table_dir: str) -> DataFrame:
    cur = read_changelog(spark, table_dir, ["run_id", "epoch", "split"])
    return cur.select("run_id", "epoch", "split", "n_rows", (F.col("hits") / F.col("n_rows")).alias("accuracy"))


# ---------------------------------------------------------------- trial leaderboard

def start_trial_leaderboard(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                            files_per_trigger: int = 1) -> StreamingQuery:
    """Each study's best counting trial and number of counting trials."""
    s = _source(spark, source_dir, TRIALS_SCHEMA, files_per_trigger).dropDuplicates(["study_id", "trial"])
    counting = (F.col("state") == "COMPLETE") & F.col("value").isNotNull()
    agg = s.groupBy("study_id").agg(
        F.min(F.when(counting, F.struct(F.col("value").alias("v"), F.col("trial").alias("t"),
                                        F.col("learn_rate").alias("lr"), F.col("optimizer").alias("o")))).alias("b"),
        F.count_if(counting).alias("n_complete"))
    return _start(agg, table_dir, checkpoint_dir)


def read_trial_leaderboard(spark: SparkSession, table_dir: str) -> DataFrame:
    cur = read_changelog(spark, table_dir, ["study_id"]).filter(F.col("b").isNotNull())
    return cur.select("study_id", F.col("b.t").alias("best_trial"), F.col("b.v").alias("best_value"),
                      F.col("b.lr").alias("best_learn_rate"), F.col("b.o").alias("best_optimizer"), "n_complete")


# ---------------------------------------------------------------- early-stop monitor

STOP_SCHEMA = "run_id string, best_epoch int, best_loss double, stop_epoch int, n_epochs bigint"
STOP_STATE = "epochs array<int>, modified array<bigint>, files array<string>, losses array<double>"


def _patience(epochs, losses, patience):
    best = best_epoch = stop = None
    c = 0
    for e, s in sorted(zip(epochs, losses)):
        finite = s is not None and s == s and abs(s) != float("inf")
        if finite and (best is None or s < best):
            best, best_epoch, c = s, e, 0
        else:
            c += 1
        if c >= patience:
            stop = e
            break
    return best_epoch, best, stop


def _monitor(patience: int):
    def update(key, batches, state):
        hist = {}
        if state.exists:
            ep, mo, fi, lo = state.get
            for e, m, f, v in zip(ep, mo, fi, lo):
                hist[e] = (m, f, v)
        for pdf in batches:
            for e, m, f, v in zip(pdf["epoch"], pdf["modified"], pdf["source_file"], pdf["test_loss"]):
                cand = (int(m), f, None if v is None else float(v))
                if e not in hist or (cand[0], cand[1]) > (hist[e][0], hist[e][1]):
                    hist[int(e)] = cand
        eps = sorted(hist)
        state.update(([int(e) for e in eps], [hist[e][0] for e in eps], [hist[e][1] for e in eps],
                      [hist[e][2] for e in eps]))
        be, bl, st = _patience(eps, [hist[e][2] for e in eps], patience)
        yield pd.DataFrame({"run_id": [key[0]], "best_epoch": [be], "best_loss": [bl], "stop_epoch": [st],
                            "n_epochs": [len(eps)]}).astype({"best_epoch": "Int32", "stop_epoch": "Int32"})
    return update


def start_early_stop_monitor(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                             patience: int = 5, files_per_trigger: int = 1) -> StreamingQuery:
    """Per run, where patience-based early stopping on test loss fires.

    The state of a run is its clean history (one winning row per epoch, a
    history's length); every batch that touches a run re-applies the rule, so a
    re-logged epoch replaces its earlier value first.
    """
    s = _source(spark, source_dir, EPOCH_METRICS_SCHEMA, files_per_trigger)
    s = s.select(hx.run_id_from_path(F.col("source_file")).alias("run_id"), "epoch", "source_file", "test_loss",
                 F.unix_micros("file_modified_at").alias("modified"))
    out = s.groupBy("run_id").applyInPandasWithState(_monitor(patience), STOP_SCHEMA, STOP_STATE, "update",
                                                      "NoTimeout")
    return _start(out, table_dir, checkpoint_dir)


def read_early_stops(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_changelog(spark, table_dir, ["run_id"]).select(
        "run_id", "best_epoch", "best_loss", "stop_epoch", "n_epochs")
