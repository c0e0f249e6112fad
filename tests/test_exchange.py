"""Text files that lose nothing, and metric files loaded from nested folders."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from epochwise.plans import history, preparation
from tests.oracle import duck_rows

# Made-up values that text formats tend to lose.
ROWS = [(1, "a\r\nb", 1.5), (2, "", float("nan")), (3, None, float("inf")), (4, ' x;"q"\\ ', None), (5, "\n", -0.0),
        (6, "\\", float("-inf")), (7, '"', 5e-324), (8, "\r", 0.1), (9, "é ☃", 1e300), (10, '\\"', 1.0), (11, "null", 2.0),
        (12, "#c", 3.0), (12, "#c", 3.0), (None, None, None), (13, '""', 4.0), (14, " ", 5.0)]


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_contacts_come_back(spark, request, where):
    base = request.getfixturevalue(where)
    columns, want = duck_rows(preparation.DELIMITED_CONTACTS_ROUNDTRIP_SQL, base)
    got = preparation.delimited_contacts_roundtrip(spark, base)
    assert got.columns == columns
    assert Counter(repr(tuple(r)) for r in got.collect()) == Counter(repr(tuple(r.values())) for r in want)


def test_metric_files_of_nested_folders(spark, tmp_path):
    header = "epoch,train_loss,test_loss,train_accuracy,test_accuracy,batch_size\n"
    root = tmp_path / "runs a+b%20"
    files = {"1.1_a_metrics.csv": "1,NaN,,0.5,Infinity,64.0\n", "x y/ü%25/1.1_a_metrics.csv": "2,0.1,-Infinity,,,1.0\n" * 2,
             "x y/1.2 b%2F_metrics.csv": "", "x y/notes.csv": "broken"}
    for name, lines in files.items():
        os.makedirs((root / name).parent, exist_ok=True)
        (root / name).write_text((header if name != "x y/notes.csv" else "") + lines, encoding="utf-8")
    got = history.load_metric_files(spark, str(root))
    assert sorted(repr(tuple(r)) for r in got.collect()) == sorted(map(repr, [
        ("1.1_a", "", 1, float("nan"), None, 0.5, float("inf"), 64.0),
        *[("1.1_a", "x y/ü%25", 2, 0.1, float("-inf"), None, None, 1.0)] * 2]))
