"""Hard negatives and whitening against numpy, on small vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from epochwise.llm.hard_negatives import Bucket, mine_hard_negatives
from epochwise.llm.whitening import covariance, orthogonal_columns, pivoted_cholesky, whiten

SCHEMA = "vec_id long, label int, embedding array<long>, score double, rank string"


def rows_of(spark, rows):
    return spark.createDataFrame([(*row, None, "x") for row in rows], SCHEMA)


def brute_force(rows, positives, negatives):
    out = []
    kept = {i: (label, np.array(v)) for i, label, v in rows if label is not None and v and None not in v}
    for a, (label, own) in kept.items():
        if a % 4:
            continue
        scores = sorted(((-int(v @ own), i) for i, (_, v) in kept.items() if i != a))
        for s, p in [x for x in scores if kept[x[1]][0] == label][:positives]:
            fit = [x for x in scores if kept[x[1]][0] != label and 30 * -s <= 100 * -x[0] <= 90 * -s][:negatives]
            out += [(a, p, rank + 1, i, -s, -t) for rank, (t, i) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("spread", [4, 40])
def test_hard_negatives_equal_brute_force(spark, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-60, 60, (6, 5))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.integers(-spread, spread, 5)).tolist()) for i in range(300)]
    rows += [(1000 + i, 1, rows[4][2]) for i in range(30)]  # many equal vectors
    rows += [(2000, None, [1] * 5), (2001, 1, None), (2002, 1, [1, None, 1, 1, 1]), (2004, 2, [0] * 5), (2003, 1, [])]
    got = mine_hard_negatives(rows_of(spark, rows + rows[:3]), F.col("vec_id") % 4 == 0, 3, 4, anchors_per_pass=50)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 3, 4)


def test_no_anchors_give_no_negatives(spark):
    assert mine_hard_negatives(rows_of(spark, [(1, 1, [1, 2])]), F.lit(False)).count() == 0
    assert mine_hard_negatives(rows_of(spark, []), F.lit(True)).count() == 0


def test_coordinate_lists_prune_and_lose_nothing():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-100, 100, (2000, 8)).astype(float)
    bucket, anchor = Bucket(vectors), vectors[7]
    scores = vectors @ anchor
    for least in (-1e5, 0, 0.5 * scores[7], 0.95 * scores[7], 1e9):
        rows, found = bucket.reach(anchor, least)
        assert set(rows) == set(np.flatnonzero(scores >= least)) and (found == scores[rows]).all()
    seen = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            seen.append(np.size(key))
            return np.asarray(self)[key]
    bucket.vectors = vectors.view(Watched)
    bucket.reach(anchor, 0.95 * scores[7])
    assert max(seen) < 400  # most vectors never get a score


def test_factor_gives_eigenvalues_of_a_singular_matrix():
    parts = np.random.default_rng(5).normal(size=(6, 4)) * [1, 10, 1e-3, 100]
    scatter = parts @ parts.T
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    assert columns.shape == (6, 4) and np.allclose(columns @ columns.T, scatter)
    assert np.allclose((columns**2).sum(axis=0), np.linalg.svd(parts, compute_uv=False) ** 2, rtol=1e-6)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(8)
    data = (rng.normal(size=(400, 3)) @ rng.normal(size=(3, 5)) * 50 + 1_000_000).round().astype(int)
    data[:, 4] = 7  # a dimension without variance
    rows = [(i, 1, v.tolist()) for i, v in enumerate(data)] + [(900, 1, None), (901, 1, [1, None, 1, 1, 1]), (902, 1, [1])]
    got, fitted = whiten(rows_of(spark, rows), most=3)
    n, sums, spread = covariance(got, "whitened")
    assert n == 400 == fitted["n"] and fitted["sums"] == data.sum(axis=0).tolist()
    assert np.abs(spread - np.eye(3)).max() < 1e-6 and got.columns[:5] == ["vec_id", "label", "embedding", "score", "rank"]
    values = np.linalg.eigvalsh(np.cov(data.T))[::-1]
    assert np.allclose(fitted["explained"], values[:3] / values.sum())


def test_whitening_without_variance(spark):
    assert whiten(rows_of(spark, []))[0].count() == 0
    assert whiten(rows_of(spark, [(1, 1, [3, 4]), (2, 1, [3, 4])]))[0].count() == 0
