"""Exact copies, similar documents and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import duckdb
import numpy as np

from epochwise.llm import jaccard_join
from epochwise.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from epochwise.llm.graph import components
from epochwise.llm.jaccard_join import link_similar, may_agree, parity_bits, short_prefix
from epochwise.llm.storage import written
from epochwise.llm.substring_dedup import drop_repeated_passages, phrases, spans_of


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(n)]


def test_exact_duplicates_match_brute_force(docs_of):
    texts = [None, "", " \n", "ab cd", "a bcd", "abcd ", "x" * 40, "x" * 39 + "y", "x" * 20 + " " + "x" * 20, "é" * 9]
    got = {r["doc_id"]: r for r in exact_duplicates(docs_of(texts), block_bytes=4).collect()}
    plain = {i: re.sub(r"[ \t-\r]", "", t or "") for i, t in enumerate(texts)}
    for i, body in plain.items():
        group = [k for k, other in plain.items() if other == body]
        keep = min(group, key=lambda k: (-len(texts[k] or ""), k))
        assert got[i][1:] == (keep, len(group), keep == i, hashlib.sha256(body.encode()).hexdigest())


def test_exact_duplicates_of_repeated_rows_and_no_rows(docs_of):
    docs = docs_of(["a b", "c"])
    twice = docs.unionAll(docs)
    assert sorted(r["kept"] for r in exact_duplicates(twice).collect()) == [False, False, True, True]
    kept = drop_exact_duplicates(twice)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(1, i) for i in range(40, 60)] + [(5, 5)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(11, 31), 10), **dict.fromkeys(range(40, 60), 1)}


def similar_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Number of shingles and smallest connected id of each text, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    links = [(a, b) for a in sets for b in sets
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    least, before = {i: i for i in sets}, None
    while least != before:
        before = dict(least)
        for a, b in links:
            least[a] = min(least[a], least[b])
    return {i: (len(sets[i]), least[i]) for i in sets}


def test_similar_documents_match_brute_force(docs_of):
    texts = {0: None, 1: "", 2: "one two", 3: "ONE  two", 4: "one two three"}
    for group in range(4):
        base = words(group, 60)
        for copy in range(8):
            changed = list(base)
            for at in random.Random(copy).sample(range(60), copy // 3):
                changed[at] = f"new{copy}"
            texts[100 + 10 * group + copy] = " ".join(changed + words(7, 3 * (copy % 2)))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_similar(docs_of(texts)).collect()}
    assert got == similar_groups(texts)


def test_loose_cluster_hangs_together_without_comparing_all_pairs(docs_of, monkeypatch):
    base, draw, texts = words(5, 200), random.Random(6), {}
    for copy in range(400):  # two copies with more than four changed words between them are rarely similar
        changed = list(base)
        for at in draw.sample(range(200), draw.choice([1, 2, 3, 3, 4])):
            changed[at] = f"new{copy}"
        texts[copy] = " ".join(changed)
    compared = []

    def counting(df, name):
        table = written(df, name)
        if name == "pairs":
            compared.append(table.count())
        return table
    monkeypatch.setattr(jaccard_join, "written", counting)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_similar(docs_of(texts)).collect()}
    assert got == similar_groups(texts)
    assert sum(compared) < 400 * 399 / 2 / 4


def test_near_misses_of_one_text_stay_apart(docs_of):
    base = words(3, 150)
    texts = {}
    for copy in range(150):  # 80% alike: four changed words touch 16 of 147 shingles
        changed = list(base)
        for k in range(4):
            changed[10 + 35 * k] = f"new{copy}x{k}"
        texts[copy] = " ".join(changed)
    texts[500] = texts[7] + " tail"
    got = {r["doc_id"]: r["component_id"] for r in link_similar(docs_of(texts)).collect()}
    assert got == {**{i: i for i in range(150)}, 500: 7}


def test_prefix_bounds_hold_for_similar_sets():
    draw = random.Random(1)
    bound = {}
    for _ in range(3000):
        n = draw.randint(1, 80)
        x = set(draw.sample(range(300), n))
        y = set(draw.sample(sorted(x), max(1, n - draw.randint(0, n // 8)))) | set(draw.sample(range(300), draw.randint(0, n // 8)))
        x, y = sorted([sorted(x), sorted(y)], key=len)
        n, m, both = len(x), len(y), len(set(x) & set(y))
        if 100 * both < 85 * (n + m - both):
            continue
        if (n, m) not in bound:
            bound[n, m] = int(duckdb.sql(f"select {short_prefix(str(n), 85)}").fetchall()[0][0])
        assert set(x[:bound[n, m]]) & set(y[:m - -(-85 * m // 100) + 1])


def test_parity_bits_pass_all_similar_sets_and_stop_most_others(spark):
    draw = random.Random(2)
    rows = []
    for _ in range(3000):
        both = draw.randint(1, 200)
        x, y = sorted(([draw.getrandbits(64) - (1 << 63) for _ in range(draw.randint(0, both // 5))] for _ in "xy"), key=len)
        common = [draw.getrandbits(64) - (1 << 63) for _ in range(both)]
        sets = [x + common, y + common]  # rare shingles come first
        first = [v[:len(v) - -(-85 * len(v) // 100) + 1] for v in sets]
        rows.append((*first, *map(len, sets), 100 * both >= 85 * (len(x) + len(y) + both)))
    table = spark.createDataFrame(rows, "x array<long>, y array<long>, n long, m long, similar boolean")
    passed = table.selectExpr("*", f"{parity_bits('x')} as a", f"{parity_bits('y')} as b").selectExpr(
        "similar", f"{may_agree('a', 'b', 'n', 'm', 85)} as passes").groupBy("similar", "passes").count().collect()
    counts = {(r["similar"], r["passes"]): r["count"] for r in passed}
    assert (True, False) not in counts and counts[True, True] > 500
    assert counts[False, False] > counts[False, True]


def test_no_similar_documents_in_an_empty_table(docs_of):
    assert link_similar(docs_of(["a"]).limit(0)).count() == 0


def test_spans_reach_both_ends():
    assert spans_of([10, 10, 10], 3, 20) == [(0, 2)]
    assert spans_of([12, 9, 1, 1], 3, 20) == [(0, 2), (0, 3)]
    assert spans_of([1, 1, 1], 3, 20) == []


def test_repeated_passage_goes_from_all_but_the_first_document(docs_of):
    passage = ". ".join(" ".join(words(i, 9)) for i in range(6)) + "."
    alone = ". ".join(" ".join(words(50 + i, 9)) for i in range(6)) + "."
    docs = docs_of({1: alone, 2: f"{alone[:9]}.\n{passage}", 3: f"Before it. {passage} And after.", 4: None, 5: ""})
    got = {r["doc_id"]: r for r in drop_repeated_passages(docs).collect()}
    assert [got[i]["text"] for i in (1, 2, 4, 5)] == [alone, f"{alone[:9]}.\n{passage}", None, ""]
    assert got[3]["text"].split() == "Before it. And after.".split()
    assert got[3]["n_removed"] == len(phrases(passage.encode())[3]) - 1


def test_repeated_passage_without_stops_goes_from_mid_sentence(docs_of):
    texts, passages = {}, {}
    for i in range(40):
        passages[i] = words(100 + i, 50 + i % 31)
        for copy in range(2):
            around = words(1000 + 2 * i + copy, 40)
            before = (i * (3 + 4 * copy)) % 29
            texts[2 * i + copy] = " ".join([*around[:before], *passages[i], *around[before:]])
    got = {r["doc_id"]: r["text"] for r in drop_repeated_passages(docs_of(texts)).collect()}
    for i, passage in passages.items():
        assert got[2 * i] == texts[2 * i]
        left = len(got[2 * i + 1].split()) - 40
        assert 0 <= left <= 0.2 * len(passage)


def test_removal_equals_brute_force_at_any_filter_size(docs_of):
    draw = random.Random(9)
    pool = [" ".join(words(i, draw.randint(4, 9))) + draw.choice([".", "", "\n"]) for i in range(60)]
    texts = {d: " ".join(draw.choices(pool, k=draw.randint(0, 12)) * draw.choice([1, 1, 2])) for d in range(80)}
    seen, gone = {}, {}
    for d, text in texts.items():
        hashes, _, _, bounds = phrases(text.encode())
        runs = spans_of(np.diff(bounds), 3, 20)
        for first, last in runs:
            span = tuple(hashes[bounds[first]:bounds[last + 1]])
            if seen.setdefault(span, (d, first)) != (d, first):
                gone.setdefault(d, set()).update(range(first, last + 1))
    for bits in (64, 1 << 28):
        got = {r["doc_id"]: r["n_removed"] for r in drop_repeated_passages(docs_of(texts), filter_bits=bits).collect()}
        assert got == {d: len(gone.get(d, ())) for d in texts}
    assert drop_repeated_passages(docs_of(["a"]).limit(0)).count() == 0
