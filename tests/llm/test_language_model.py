"""The language model against enumeration, hand-counted base scores and held-out texts."""

from __future__ import annotations

import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from epochwise.llm.batches import slices
from epochwise.llm.language_model import States, document_likelihoods, expected_counts, log_factor, score_texts


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(1)
    chances = rng.random((3, 3))
    return States(np.array([0.2, 0.5, 0.3]), chances / chances.sum(axis=1, keepdims=True), rng.random((4, 3)) + 0.1)


def paths(codes, model):
    """Every path of states with its joint weight."""
    for path in itertools.product(range(3), repeat=len(codes)):
        weight = model.first[path[0]] * np.prod([model.ratios[c, h] for c, h in zip(codes, path)])
        yield path, weight * np.prod([model.steps[a, b] for a, b in zip(path, path[1:])])


def test_forward_recursion_matches_enumeration(model):
    texts = [[0, 1, 3, 2], [2], [1, 1, 0], [3, 0]]
    got = log_factor(np.concatenate(texts), np.append(0, np.cumsum([len(t) for t in texts])), model)
    assert np.allclose(got, [math.log10(sum(w for _, w in paths(t, model))) for t in texts])


def test_expected_counts_match_enumeration(model):
    texts = [[0, 1, 3, 2], [2], [1, 1, 0]]
    first, steps, ratios = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    for text in texts:
        total = sum(w for _, w in paths(text, model))
        for path, weight in paths(text, model):
            first[path[0]] += weight / total
            for a, b in zip(path, path[1:]):
                steps[a, b] += weight / total
            for c, h in zip(text, path):
                ratios[c, h] += weight / total
    got = expected_counts(np.concatenate(texts), np.array([0, 4, 5]), np.array([4, 1, 3]), model)
    assert np.allclose(got.first, first) and np.allclose(got.steps, steps) and np.allclose(got.ratios, ratios)


def test_base_scores_of_odd_texts(docs_of):
    texts = ["The cat sat. THE end", None, "", " \t\n", "a b Été unseen", "the the the", "the the the", "x" * 100_000]
    got = score_texts(docs_of(texts), F.col("doc_id") < 4, states=2, rounds=2).orderBy("doc_id").collect()
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    counts = Counter(w for text in words[:4] for w in text)
    n, v = sum(counts.values()), len(counts)
    for row, text in zip(got, words, strict=True):
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(text), sum(w in counts for w in text), n)
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in text))
        assert math.isfinite(row["score"])
    assert got[5]["score"] == got[6]["score"]


def test_no_rows_and_nothing_to_learn_from(docs_of):
    assert score_texts(docs_of(["a"]).limit(0), F.lit(True)).count() == 0
    assert [r["base_score"] for r in score_texts(docs_of(["a b", None]), F.lit(None).cast("boolean")).collect()] == [0.0, 0.0]


def test_states_improve_on_the_base_for_held_out_documents(spark, sf_mid):
    scores = document_likelihoods(spark, sf_mid)
    total = scores.filter("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (total[0] - total[1]) / total[2] > 0.2
    assert scores.count() == spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).count()


def test_slices_are_bounded_by_bytes():
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"t": ["aa", None, "b" * 9, "c", "d", "e" * 3]})
    assert [s["t"].to_pylist() for s in slices([batch, batch.slice(0, 0)], "t", rows=2, most_bytes=4)] == \
        [["aa", None], ["b" * 9], ["c", "d"], ["e" * 3]]
