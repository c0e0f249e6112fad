import math

import pytest
from pyspark.sql import functions as F

from epochwise.operators import history as hx
from epochwise.plans import history as hp
from tests.oracle import assert_matches

CASES = [
    ("run_metrics_ingest", hp.run_metrics_ingest, hp.RUN_METRICS_INGEST_SQL, ["run_id", "epoch"]),
    ("run_catalog", hp.run_catalog, hp.RUN_CATALOG_SQL, ["run_id"]),
    ("metric_arrays_export", hp.metric_arrays_export, hp.METRIC_ARRAYS_EXPORT_SQL, ["run_id", "metric"]),
    ("early_stop_target", hp.early_stop_target, hp.EARLY_STOP_TARGET_SQL, ["run_id"]),
    ("best_epoch", hp.best_epoch, hp.BEST_EPOCH_SQL, ["run_id"]),
    ("batch_size_profile", hp.batch_size_profile, hp.BATCH_SIZE_PROFILE_SQL, ["run_id", "epoch"]),
    ("compare_runs", hp.compare_runs, hp.COMPARE_RUNS_SQL, ["run_id", "epoch"]),
    ("related_runs", hp.related_runs, hp.RELATED_RUNS_SQL, ["run_id"]),
    ("pivot_metrics", hp.pivot_metrics, hp.PIVOT_METRICS_SQL, ["epoch"]),
    ("running_best_trial", hp.running_best_trial, hp.RUNNING_BEST_TRIAL_SQL, ["study_id", "trial"]),
    ("gradient_noise_scale", hp.gradient_noise_scale, hp.GRADIENT_NOISE_SCALE_SQL, ["run_id", "epoch"]),
    ("batch_size_schedules", hp.batch_size_schedules, hp.BATCH_SIZE_SCHEDULES_SQL, ["policy", "epoch"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, where, name, fn, sql, key):
    base = request.getfixturevalue(where)
    assert_matches(fn(spark, base), sql, base, key, tol=1e-9)


# ---------------------------------------------------------------- brute-force replays

def _ok(s):
    return s is not None and not math.isnan(s) and not math.isinf(s)


def _clamp(b):
    return max(16, min(512, b))


def replay(signals, policy):
    b, m, win, out = 64, None, [], []
    for s in signals:
        out.append(b)
        if not _ok(s):
            continue
        if policy in ("loss_delta", "confidence"):
            if m is not None:
                b = _clamp(b - 8 * ((s > m) - (s < m)))
            m = s
        elif policy == "loss_ema":
            if m is None:
                m = s
            else:
                b = _clamp(b - 8 * ((s > m) - (s < m)))
                m = 0.3 * s + 0.7 * m
        elif policy == "loss_variance":
            win = (win + [s])[-5:]
            if len(win) >= 3:
                mu = sum(win) / len(win)
                if sum((x - mu) ** 2 for x in win) / len(win) > 0:
                    b = _clamp(b - 8)
        elif policy == "gradient_noise":
            win = (win + [s])[-3:]
            g = sum(win) / len(win)
            b = _clamp(math.floor(b * 2) if g > 1.0 else max(math.floor(b / 2), 16) if g < 0.5 else b)
    return out


def _check_policy(result, series, policy):
    got = {}
    for r in result.collect():
        got.setdefault(r["run_id"], {})[r["epoch"]] = r["batch_size"]
    assert set(got) == set(series)
    for run, rows in series.items():
        rows = sorted(rows)
        sizes = replay([s for _, s in rows], policy)
        assert [got[run][e] for e, _ in rows] == sizes, run


@pytest.mark.parametrize("policy", ["loss_delta", "loss_ema", "loss_variance"])
@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_history_policies_match_replay(spark, request, where, policy):
    base = request.getfixturevalue(where)
    series = {}
    for r in hp.history(spark, base).collect():
        series.setdefault(r["run_id"], []).append((r["epoch"], r["train_loss"]))
    _check_policy(getattr(hp, f"policy_{policy}")(spark, base), series, policy)


def test_gradient_noise_policy_matches_replay(spark, sf_mid):
    series = {}
    for r in hp.gradient_noise(spark, sf_mid).collect():
        series.setdefault(r["run_id"], []).append((r["epoch"], r["gns"]))
    _check_policy(hp.policy_gradient_noise(spark, sf_mid), series, "gradient_noise")


def test_confidence_policy_matches_replay(spark, sf_mid):
    from epochwise.plans.evaluation import prediction_entropy
    series = {}
    for r in prediction_entropy(spark, sf_mid).filter("split = 'train'").collect():
        series.setdefault(r["run_id"], []).append((r["epoch"], r["entropy"]))
    _check_policy(hp.policy_confidence(spark, sf_mid), series, "confidence")


def test_known_loss_delta_sizes(spark):
    sig = spark.createDataFrame([("r", e + 1, s) for e, s in enumerate([1.0, 0.8, 0.7, 0.9, 0.5])],
                                "run_id string, epoch int, signal double")
    got = [r["batch_size"] for r in hx.replay_policy(sig, "loss_delta").orderBy("epoch").collect()]
    assert got == [64, 64, 72, 80, 72]


def test_known_patience(spark):
    h = spark.createDataFrame([("r", e + 1, s) for e, s in enumerate([1.0, 0.8, 0.9, 0.8, 0.85, 0.1])],
                              "run_id string, epoch int, test_loss double")
    r = hx.patience_stop(h, "test_loss", 3).first()
    assert (r["best_epoch"], r["best_loss"], r["stop_epoch"], r["n_epochs"]) == (2, 0.8, 5, 6)


def patience_replay(rows, patience=5):
    best = best_epoch = stop = None
    c = 0
    for e, s in sorted(rows):
        if _ok(s) and (best is None or s < best):
            best, best_epoch, c = s, e, 0
        else:
            c += 1
        if c >= patience:
            stop = e
            break
    return best_epoch, best, stop


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_early_stop_patience_matches_replay(spark, request, where):
    base = request.getfixturevalue(where)
    series = {}
    for r in hp.history(spark, base).collect():
        series.setdefault(r["run_id"], []).append((r["epoch"], r["test_loss"]))
    for r in hp.early_stop_patience(spark, base).collect():
        exp = patience_replay(series[r["run_id"]])
        assert (r["best_epoch"], r["best_loss"], r["stop_epoch"]) == exp
        assert r["n_epochs"] == len(series[r["run_id"]])


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_trial_side_tracking_matches_replay(spark, request, where):
    base = request.getfixturevalue(where)
    trials = {(r["study_id"], r["trial"]): r for r in hp.distinct_trials(spark, base).collect()}
    for r in hp.trial_side_tracking(spark, base).collect():
        t = trials[(r["study_id"], r["trial"])]
        side, ok = 28, True
        for layer in t["conv"]:
            if layer["pool_type"] != "none":
                ok = ok and layer["pool_kernel_size"] <= side
                side = side // layer["pool_kernel_size"]
        assert (r["final_side"], r["feasible"]) == (side, ok)
        assert r["recorded_infinite"] == (t["value"] == float("inf"))


def test_history_round_trips_through_csv(spark, sf_mid, tmp_path):
    h = hp.run_metrics_ingest(spark, sf_mid, out_dir=str(tmp_path))
    back = hp.read_history_csv(spark, str(tmp_path / "history_csv"))
    cols = h.columns
    a = sorted(map(tuple, h.select(cols).collect()), key=str)
    b = sorted(map(tuple, back.select(cols).collect()), key=str)
    assert len(a) == len(b) and all(str(x) == str(y) for x, y in zip(a, b))
    again = hp.run_metrics_ingest(spark, sf_mid, out_dir=str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "history")).count() == again.count()


def test_clean_history_laws(spark, odd_dir):
    h = hp.history(spark, odd_dir)
    assert h.groupBy("run_id", "epoch").count().filter("count > 1").count() == 0
    bad = h.filter((F.col("test_accuracy") < 0) | (F.col("test_accuracy") > 1)).count()
    assert bad == 0
