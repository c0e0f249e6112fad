"""The stored run history: merges, interrupted and competing merges, growing buckets."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from epochwise.operators import history as hx
from epochwise.plans import history as hp

SCHEMA = hp.EPOCH_METRICS_SCHEMA


def metric_rows(spark, seed: int, n: int = 300):
    """Made-up metric rows with repeated runs and epochs, and some nulls."""
    draw = random.Random(seed)
    rows = [(draw.choice([None, *(f"results/{part}/06.{run}_metrics.csv" for part in "ab" for run in range(20))]),
             draw.choice([None, *range(1, 9)]), *(draw.choice([None, draw.random()]) for _ in range(4)), 64.0,
             dt.datetime(2024, 1, 1 + draw.randrange(20))) for _ in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def content(df):
    return sorted(map(str, df.collect()))


def test_merges_equal_cleaning_all_rows_at_once(spark, tmp_path):
    table = str(tmp_path / "history")
    parts = [metric_rows(spark, seed) for seed in range(3)]
    hp.store_history(parts[0], table, bucket_rows=50)
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionAll(part)
        for _ in range(2):  # a repeated merge changes nothing
            hp.merge_history(spark, table, part, bucket_rows=50)
            assert content(hp.read_stored_history(spark, table)) == content(hx.clean_history(whole))
    assert content(hp.read_stored_history(spark, table, version=1)) == content(hx.clean_history(parts[0]))


def test_merge_reads_and_writes_only_touched_buckets(spark, tmp_path):
    table = str(tmp_path / "history")
    hp.store_history(metric_rows(spark, 1), table, bucket_rows=30)
    before = hp.load_version(spark, table)
    one = metric_rows(spark, 2).filter("source_file = 'results/a/06.3_metrics.csv'")
    hp.merge_history(spark, table, one, bucket_rows=30)
    after = hp.load_version(spark, table)
    assert len(before.folders) > 2
    assert len(set(after.folders.values()) - set(before.folders.values())) == 1
    hp.merge_history(spark, table, one.limit(0), bucket_rows=30)
    assert hp.load_version(spark, table) == after


def test_a_stop_before_the_switch_loses_nothing(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "history")
    old, new = metric_rows(spark, 1), metric_rows(spark, 2)
    hp.store_history(old, table)
    with monkeypatch.context() as patched:
        def stop(*_):
            raise KeyboardInterrupt
        patched.setattr(hp, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            hp.merge_history(spark, table, new)
    assert content(hp.read_stored_history(spark, table)) == content(hx.clean_history(old))
    hp.merge_history(spark, table, new)
    assert content(hp.read_stored_history(spark, table)) == content(hx.clean_history(old.unionAll(new)))


def test_the_later_of_two_merges_at_once_fails(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "history")
    old, first, second = (metric_rows(spark, seed) for seed in range(3))
    hp.store_history(old, table)
    start = hp.load_version(spark, table)
    hp.merge_history(spark, table, first)
    with monkeypatch.context() as patched:
        patched.setattr(hp, "load_version", lambda *_: start)
        with pytest.raises(FileExistsError):
            hp.merge_history(spark, table, second)
    assert content(hp.read_stored_history(spark, table)) == content(hx.clean_history(old.unionAll(first)))


def test_buckets_grow_with_the_table(spark, tmp_path):
    table = str(tmp_path / "history")
    small, large = metric_rows(spark, 1, 10), metric_rows(spark, 2)
    hp.merge_history(spark, table, small, bucket_rows=20)  # creates the table
    hp.merge_history(spark, table, large, bucket_rows=20)
    assert hp.load_version(spark, table).buckets == 1
    hp.merge_history(spark, table, small, bucket_rows=20)
    assert hp.load_version(spark, table).buckets > 4
    assert content(hp.read_stored_history(spark, table)) == content(hx.clean_history(small.unionAll(large)))


def test_an_empty_table_can_be_stored(spark, tmp_path):
    table = str(tmp_path / "history")
    hp.store_history(metric_rows(spark, 1).limit(0), table)
    assert hp.read_stored_history(spark, table).count() == 0
