"""Held-out accuracy of the quality classifier, leaked passages, and the whole pipeline."""

from __future__ import annotations

import os
import random
import sys
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from epochwise.llm.decontamination import drop_leaks, find_leaks
from epochwise.llm.quality import forward_backward, quality_scores, train_quality

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
import corpus_pipeline


def test_marginals_match_enumeration():
    bad, steps = np.array([0.5, -1.0, 2.0, 0.3]), np.array([[0.4, -0.2], [0.1, 0.9]])
    chance, pairs = forward_backward(bad, steps, np.array([1, 3]))
    total, want, want_pairs = 0.0, np.zeros(3), np.zeros((2, 2))
    for code in range(8):
        y = [code >> k & 1 for k in range(3)]
        weight = np.exp(bad[1:] @ y + steps[y[0], y[1]] + steps[y[1], y[2]])
        total += weight
        want += weight * np.array(y)
        for a, b in zip(y, y[1:]):
            want_pairs[a, b] += weight
    assert np.allclose(chance, [1 / (1 + np.exp(-0.5)), *(want / total)]) and np.allclose(pairs, want_pairs / total)


def test_quality_on_held_out_documents(spark, sf_mid):
    docs, labels = (spark.read.parquet(os.path.join(sf_mid, f"{t}.parquet")) for t in ("documents", "labels"))
    scores = quality_scores(docs, train_quality(docs, labels))
    held = scores.filter("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    assert scores.count() == docs.count() and len(held) > 50
    assert sum(r["quality"] == r["predicted"] for r in held) / len(held) > 0.93


def test_quality_without_labels(docs_of, spark):
    none = spark.createDataFrame([(0, None)], "doc_id long, quality int")
    docs = docs_of(["a", None])
    assert [r["score"] for r in quality_scores(docs, train_quality(docs, none)).collect()] == [0.5, 0.5]


def test_leaked_items_are_found_and_others_left(docs_of, spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon"
    words = item.split()
    docs = docs_of({1: f"Before, {item.upper()}! After", 2: " ".join(words[:10]), 3: None, 4: "",
                    5: " ".join([*words[:19], "changed"]), 6: "nothing to see here at all", 7: item})
    benchmark = spark.createDataFrame([(0, item), (1, "too short"), (2, None)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): (round(r["similarity"], 3), r["start"]) for r in find_leaks(docs, benchmark).collect()}
    assert got == {(1, 0): (1.0, 1), (5, 0): (0.938, 0), (7, 0): (1.0, 0)}
    assert sorted(r["doc_id"] for r in drop_leaks(docs, benchmark).collect()) == [2, 3, 4, 6]
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_items_are_found_without_the_template_they_share(docs_of, spark):
    template = " ".join(f"shared{k}" for k in range(84))
    own = [" ".join(f"own{i}x{k}" for k in range(36)) for i in range(40)]
    benchmark = spark.createDataFrame([(i, f"{template} {text}") for i, text in enumerate(own)], "item_id long, text string")
    docs = docs_of([" ".join([*(f"before{k}" for k in range(5 * i)), text]) for i, text in enumerate(own)])
    got = {(r["doc_id"], r["item_id"]): round(r["similarity"], 3) for r in find_leaks(docs, benchmark).collect()}
    assert got == {(i, i): round(32 / (36 + 80 / 40), 3) for i in range(40)}


def test_index_finds_what_comparing_all_windows_finds(docs_of, spark):
    draw = random.Random(4)
    pool = [f"w{k}" for k in range(400)]
    items = {i: draw.choices(pool, k=draw.choice([15, 24, 40])) for i in range(30)}
    items[30] = items[0]  # two items with one text
    texts = {}
    for d in range(150):
        part = list(items[draw.randrange(30)])
        for at in draw.sample(range(len(part)), draw.randrange(3)):
            part[at] = "changed"
        texts[d] = [*draw.choices(pool, k=draw.randrange(30)), *part, *draw.choices(pool, k=draw.randrange(30))]

    def shingles(words):
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}
    holders = Counter(s for item in items.values() for s in shingles(item))
    want = {}
    for d, words in texts.items():
        for i, item in items.items():
            own = shingles(item)
            total = sum(1 / holders[s] for s in own)
            best = max(sum(1 / holders[s] for s in own & shingles(words[max(k, 0):k + len(item)])) / total
                       for k in range(-len(item), len(words)))
            if best >= 0.8 - 1e-9:
                want[d, i] = round(best, 6)
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): round(r["similarity"], 6)
           for r in find_leaks(docs_of({d: " ".join(words) for d, words in texts.items()}), benchmark).collect()}
    assert got.items() <= want.items() and len(got) >= 0.95 * len(want) > 50


def test_no_documents_hold_no_leaks(docs_of, spark):
    benchmark = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert find_leaks(docs_of(["a"]).limit(0), benchmark).count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, sf_small):
    packed = corpus_pipeline.run(spark, sf_small)
    ends = packed.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert 0 < packed.select("doc_id").distinct().count() < 200 and max(r[1] for r in ends) <= 2048
    doc = packed.agg({"doc_id": "min"}).first()[0]
    pieces = packed.filter(packed["doc_id"] == doc).orderBy("piece").collect()
    ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).filter(f"doc_id = {doc}").first()["text"]
    assert tokenizer.decode(ids[:-1], skip_special_tokens=False) == text and ids[-1] == 0
