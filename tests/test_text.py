import re
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from epochwise.plans import text as tp
from tests.oracle import assert_matches, duck_rows

CASES = [
    ("review_lines_ingest", tp.review_lines_ingest, tp.REVIEW_LINES_INGEST_SQL, ["line_id"]),
    ("split_ordered", tp.split_ordered, tp.SPLIT_ORDERED_SQL, ["line_id"]),
    ("token_counts", tp.token_counts, tp.TOKEN_COUNTS_SQL, ["token"]),
    ("build_vocab", tp.build_vocab, tp.BUILD_VOCAB_SQL, ["token"]),
    ("build_vocab_gapped", tp.build_vocab_gapped, tp.BUILD_VOCAB_GAPPED_SQL, ["token"]),
    ("sentiment_text_batches", tp.sentiment_text_batches, tp.SENTIMENT_TEXT_BATCHES_SQL, ["line_id"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, where, name, fn, sql, key):
    base = request.getfixturevalue(where)
    assert_matches(fn(spark, base), sql, base, key)


def test_parse_edge_cases(spark):
    from epochwise.operators.text import parse_review_lines
    # Made-up review lines covering each validation outcome.
    lines = [(1, "  1\tgood film\t with tab \r", "ok", 1, "good film\t with tab"),
             (2, "   \t  ", "blank", None, None), (3, "no tab here", "no_tab", None, None),
             (4, "pos\ttext", "bad_label", None, None), (5, "1.0\ttext", "bad_label", None, None),
             (6, "-1\t  Mixed CASE", "ok", -1, "  Mixed CASE"), (7, "+2\tx", "ok", 2, "x"),
             (8, " 0\tunicode space ", "ok", 0, "unicode space"), (9, "\t", "blank", None, None)]
    df = spark.createDataFrame([(i, "f", i, s) for i, s, *_ in lines], "line_id long, source_file string, line_no int, line string")
    got = {r["line_id"]: (r["status"], r["label"], r["text"]) for r in parse_review_lines(df).collect()}
    for i, _, status, label, text in lines:
        assert got[i] == (status, label, text), i


def test_known_vocab_answers(spark, tmp_path):
    import os
    base = str(tmp_path)
    # Two made-up review lines with the tokens 'b a c' and 'c b'.
    spark.createDataFrame([(1, "r.tsv", 1, "1\tb a c"), (2, "r.tsv", 2, "0\tc b")],
                          "line_id long, source_file string, line_no int, line string").write.parquet(
        os.path.join(base, "review_lines.parquet"))
    v = {r["token"]: r["id"] for r in tp.build_vocab(spark, base).collect()}
    assert v == {"<PAD>": 0, "<UNK>": 1, "b": 2, "c": 3}
    g = {r["token"]: r["id"] for r in tp.build_vocab_gapped(spark, base).collect()}
    assert g == {"<unk>": 0, "b": 1, "c": 3}


def _tokens(text):
    return re.findall(r"[^\W_]+|[^\w\s]|_", text.lower())


def test_multimodal_batches_brute_force(spark, sf_mid):
    from epochwise.plans.imaging import decoded
    imgs = sorted((r["image_id"], r["label"]) for r in decoded(spark, sf_mid).filter("dataset = 'fashion'").collect())
    names = {r["label"]: r["review"] for r in spark.read.parquet(f"{sf_mid}/label_names.parquet")
             .filter("dataset = 'fashion'").collect()}
    vocab = {}
    for lab in sorted(names):
        for t in _tokens(names[lab]):
            vocab.setdefault(t, len(vocab) + 1)
    got = {r["image_id"]: r for r in tp.multimodal_batches(spark, sf_mid).collect()}
    assert len(got) == len(imgs)
    for k, (i, lab) in enumerate(imgs):
        ids = [vocab[t] for t in _tokens(names[lab])]
        r = got[i]
        assert (r["batch_id"], r["pos"], r["label"], r["length"]) == (k // 8, k % 8, lab, len(ids))
        assert r["ids"][: len(ids)] == ids and set(r["ids"][len(ids):]) <= {0}


def test_approx_token_frequencies_bounds(spark, sf_mid):
    exact = {r["token"]: r["n"] for r in tp.token_counts(spark, sf_mid).collect()}
    n_total = sum(exact.values())
    got = {r["token"]: r["n_est"] for r in tp.approx_token_frequencies(spark, sf_mid).collect()}
    for t, n in exact.items():
        if n >= 0.002 * n_total:
            assert t in got
        if n < 0.001 * n_total:
            assert t not in got
    for t, est in got.items():
        assert abs(est - exact[t]) <= 0.0005 * n_total


def test_distinct_token_estimate_within_five_percent(spark, sf_mid):
    _, rows = duck_rows(tp.DISTINCT_TOKEN_COUNTS_SQL, sf_mid)
    exact = {r["source_file"]: r["n"] for r in rows}
    got = {r["source_file"]: r["distinct_est"] for r in tp.distinct_token_estimate(spark, sf_mid).collect()}
    assert got.keys() == exact.keys()
    for f, n in exact.items():
        assert abs(got[f] - n) <= 0.05 * n


def test_frequent_token_counters_stay_bounded():
    k = 50
    texts = [["often"] * 3 + [f"rare{i}-{j}" for j in range(7)] for i in range(1000)]
    found = list(tp._misra_gries(k)([pd.DataFrame({"tokens": texts})]))[0]
    counts = dict(zip(found["token"], found["c"]))
    total = counts.pop(None)
    assert total == 10_000 and len(counts) <= k
    assert 3000 - total / k <= counts["often"] <= 3000
