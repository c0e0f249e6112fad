import pytest

from epochwise.plans import evaluation as ev
from tests.oracle import assert_matches

G = ["run_id", "epoch", "split"]
R = ["run_id", "epoch", "example_id"]
CASES = [
    ("regression_errors", ev.regression_errors, ev.REGRESSION_ERRORS_SQL, G),
    ("binary_accuracy", ev.binary_accuracy, ev.BINARY_ACCURACY_SQL, G),
    ("multiclass_accuracy", ev.multiclass_accuracy, ev.MULTICLASS_ACCURACY_SQL, G),
    ("confusion_metrics", ev.confusion_metrics, ev.CONFUSION_METRICS_SQL, G),
    ("threshold_curve", ev.threshold_curve, ev.THRESHOLD_CURVE_SQL, [*G, "threshold"]),
    ("binary_log_loss", ev.binary_log_loss, ev.BINARY_LOG_LOSS_SQL, G),
    ("cross_entropy", ev.cross_entropy, ev.CROSS_ENTROPY_SQL, G),
    ("mixed_label_metrics", ev.mixed_label_metrics, ev.MIXED_LABEL_METRICS_SQL, G),
    ("prediction_entropy", ev.prediction_entropy, ev.PREDICTION_ENTROPY_SQL, G),
    ("epoch_summary", ev.epoch_summary, ev.EPOCH_SUMMARY_SQL, G),
    ("accuracy_by_slice", ev.accuracy_by_slice, ev.ACCURACY_BY_SLICE_SQL, ["run_id", "epoch", "slice"]),
    ("logit_residuals", ev.logit_residuals, ev.LOGIT_RESIDUALS_SQL, R),
    ("softmax_probs", ev.softmax_probs, ev.SOFTMAX_PROBS_SQL, R),
    ("activations", ev.activations, ev.ACTIVATIONS_SQL, R),
    ("top_methods", ev.top_methods, ev.TOP_METHODS_SQL, ["rank"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, where, name, fn, sql, key):
    base = request.getfixturevalue(where)
    assert_matches(fn(spark, base), sql, base, key, tol=1e-8)


def test_approx_distinct_within_five_percent(spark, sf_mid):
    from pyspark.sql import functions as F
    from epochwise.sources.tables import read_table
    exact = {r[0]: r[1] for r in read_table(spark, sf_mid, "predictions").groupBy("run_id")
             .agg(F.countDistinct("example_id")).collect()}
    for r in ev.approx_distinct_examples(spark, sf_mid).collect():
        assert abs(r["distinct_est"] - exact[r["run_id"]]) <= 0.05 * exact[r["run_id"]]


def test_threshold_curve_holds_the_counts_at_one_half(spark, sf_mid):
    curve = ev.threshold_curve(spark, sf_mid).filter("threshold >= 0").collect()
    for want in ev.confusion_metrics(spark, sf_mid).collect():
        rows = [r for r in curve if all(r[c] == want[c] for c in G)]
        if rows:
            got = min(rows, key=lambda r: r["threshold"])
            assert [got[c] for c in ("tp", "fp", "tn", "fn")] == [want[c] for c in ("tp", "fp", "tn", "fn")]
        else:  # every score is below one half
            assert want["tp"] == want["fp"] == 0
