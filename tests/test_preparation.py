import pytest
from pyspark.sql import functions as F

from epochwise.operators import features as fx
from epochwise.plans import preparation as prep
from tests.oracle import assert_matches

CASES = [
    ("bank_contacts_ingest", prep.bank_contacts_ingest, prep.BANK_CONTACTS_INGEST_SQL, ["contact_id"]),
    ("binarize_target", prep.binarize_target, prep.BINARIZE_TARGET_SQL, ["contact_id"]),
    ("one_hot_categories", prep.one_hot_categories, prep.ONE_HOT_CATEGORIES_SQL, ["contact_id", "column"]),
    ("split_stratified", prep.split_stratified, prep.SPLIT_STRATIFIED_SQL, ["contact_id"]),
    ("class_weights", prep.class_weights, prep.CLASS_WEIGHTS_SQL, ["contact_id"]),
    ("housing_ingest", prep.housing_ingest, prep.HOUSING_INGEST_SQL, ["block_id"]),
    ("standard_scale", prep.standard_scale, prep.STANDARD_SCALE_SQL, ["block_id"]),
    ("minmax_scale", prep.minmax_scale, prep.MINMAX_SCALE_SQL, ["block_id"]),
    ("mask_missing", prep.mask_missing, prep.MASK_MISSING_SQL, ["block_id"]),
    ("impute_mean", prep.impute_mean, prep.IMPUTE_MEAN_SQL, ["block_id"]),
    ("impute_median", prep.impute_median, prep.IMPUTE_MEDIAN_SQL, ["block_id"]),
    ("specimens_ingest", prep.specimens_ingest, prep.SPECIMENS_INGEST_SQL, ["specimen_id"]),
    ("preprocess_table", prep.preprocess_table, prep.PREPROCESS_TABLE_SQL, ["contact_id"]),
    ("one_hot_labels", prep.one_hot_labels, prep.ONE_HOT_LABELS_SQL, ["specimen_id"]),
    ("leakfree_training_table", prep.leakfree_training_table, prep.LEAKFREE_TRAINING_TABLE_SQL,
     ["split", "label"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, where, name, fn, sql, key):
    base = request.getfixturevalue(where)
    assert assert_matches(fn(spark, base), sql, base, key) > 0


def test_twenty_thousand_categories_encode(spark):
    rows = spark.range(20_000).select("id", F.concat(F.lit("é"), F.col("id")).alias("a"), F.when(F.col("id") > 5, "x").alias("b"))
    table = fx.category_table(rows, ["a", "b"])
    want = {v: k - 1 if k else None for k, v in enumerate(sorted(f"é{i}" for i in range(20_000)))}
    assert {r["category"]: r["position"] for r in table.filter("column = 'a'").collect()} == want
    assert [tuple(r) for r in table.filter("column = 'b'").collect()] == [("b", "x", None)]
    got = fx.one_hot_positions(rows, ["a", "b"], table, "hot")
    assert {r["a"]: r["hot"] for r in got.collect()} == {v: [] if k is None else [k] for v, k in want.items()}


def test_dense_indicators(spark):
    rows = spark.createDataFrame([([],), ([0, 1],), ([1, 3],)], "hot array<int>")
    assert [r[0] for r in rows.select(fx.dense_indicators("hot", 4)).collect()] == [[0, 0, 0, 0], [1, 1, 0, 0], [0, 1, 0, 1]]
