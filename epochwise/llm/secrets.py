"""Secrets in texts: strict patterns, and character models for the rest.

Two Markov models over characters are trained from labelled strings, one on random
strings and one on ordinary ones.  A token counts as a secret when the first model
explains it much better than the second.  The strict matches of the corpus are labelled
random, next to even draws from the usual alphabets.  Its strings too short to be judged
are labelled ordinary, next to numbers and the names in Python's standard library.
"""

from __future__ import annotations

import importlib
import re
import string

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochwise.llm.personal_data import span_report
from epochwise.llm.spans import Span, apart
from epochwise.llm.storage import written
from epochwise.sources.tables import read_table

KINDS = ("assign", "access", "hex")
ADDED_KIND = "random"
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
TOKEN_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
MIN_TOKEN = 12
TOKEN = re.compile(rf"(?<![{re.escape(TOKEN_CHARS)}])[{re.escape(TOKEN_CHARS)}]{{{MIN_TOKEN},}}")
LEAST_RATIO = 0.3  # natural-log units per character in favour of "random"
N = len(TOKEN_CHARS) + 1
CODES = np.zeros(256, np.int64)
CODES[list(TOKEN_CHARS.encode())] = np.arange(1, N)
UNSEEN, PRIOR = 3.0, 100.0  # steps that even chances and the general strings count for
ALPHABETS = (string.ascii_lowercase, string.ascii_uppercase, string.ascii_lowercase + string.digits,
             string.ascii_uppercase + string.digits, string.ascii_letters + string.digits, TOKEN_CHARS)
MODULES = ("argparse", "builtins", "datetime", "errno", "http.client", "inspect", "logging", "os", "signal", "socket",
           "subprocess", "tarfile", "unittest")


def strict_spans(text: str) -> list[Span]:
    """Base spans by start, then kind; leftmost and without overlap within a kind."""
    spans: list[Span] = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    if any(len(word) >= 32 for word in text.split()):
        spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def transitions(token: str) -> np.ndarray:
    """Codes of the steps between characters, the step from the start included."""
    codes = np.array([TOKEN_CHARS.find(c) + 1 for c in token])
    return np.concatenate([[0], codes[:-1]]) * N + codes


def short_transitions(text: str) -> np.ndarray:
    """How often each step occurs in the strings of a text that are too short to be judged."""
    codes = CODES[np.frombuffer(text.encode(), np.uint8)]
    edges = np.flatnonzero(np.diff(codes > 0, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    steps = (np.append(0, codes[:-1]) * N + codes)[codes > 0] if len(codes) else codes
    return np.bincount(steps[np.repeat(lengths < MIN_TOKEN, lengths)], minlength=N * N)


def identifiers() -> set[str]:
    """Names of functions, classes, methods and constants in well-known modules."""
    found: set[str] = set()
    for module in map(importlib.import_module, MODULES):
        found.update(dir(module), *(dir(value) for value in vars(module).values() if isinstance(value, type)))
    return found


def chances(counts: np.ndarray, prior: np.ndarray | float, weight: float) -> np.ndarray:
    """Chance of each next character; the prior counts as so many steps from each character."""
    counts = counts.reshape(N, N)
    return (counts + weight * prior) / (counts.sum(axis=1, keepdims=True) + weight)


def log_odds(random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Per transition, the log-likelihood ratio of the two models.

    In each model the strings of the corpus and the general ones weigh alike.
    """
    drawn, names = np.zeros((N, N)), np.zeros(N * N)
    for alphabet in ALPHABETS:
        codes = CODES[list(alphabet.encode())]
        drawn[np.ix_(np.append(0, codes), codes)] += 1000 / len(codes)
    for name in identifiers():
        np.add.at(names, transitions(name), 1)
    digits = CODES[list(string.digits.encode())]
    names.reshape(N, N)[np.ix_(np.append(0, digits), digits)] += 1000 / len(digits)  # numbers are no keys
    general = [chances(counts, 1 / N, UNSEEN) for counts in (drawn, names)]
    likely = [np.log(chances(own, prior, PRIOR) + prior) for own, prior in zip((random, ordinary), general)]
    return (likely[0] - likely[1]).ravel()


def _scan(batches):
    import pyarrow as pa
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    token = pa.struct([("start", pa.int32()), ("token", pa.string())])
    for batch in batches:
        base, open_, random = [], [], []
        for text in batch["text"].to_pylist():
            text = text or ""
            spans = strict_spans(text)
            base.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
            random.append([text[start:end] for kind, start, end in spans if kind != "assign"])
            tokens = apart([("", *m.span()) for m in TOKEN.finditer(text)], spans)
            open_.append([{"start": start, "token": text[start:end]} for _, start, end in tokens])
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(base, pa.list_(span)), pa.array(open_, pa.list_(token)),
             pa.array(random, pa.list_(pa.string()))], names=["id", "base", "open", "random"])


def _count_transitions(batches):
    """One row of counts per task, for each label."""
    import pyarrow as pa
    counts = np.zeros((2, N * N), np.int64)
    for batch in batches:
        for text in batch["text"].to_pylist():
            counts[0] += short_transitions(text or "")
        for token in batch["random"].flatten().to_pylist():
            np.add.at(counts[1], transitions(token), 1)
    label, step = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(label, pa.int32()), pa.array(step, pa.int32()),
                                      pa.array(counts[label, step], pa.int64())], names=["label", "step", "n"])


def train(texts: DataFrame, samples: DataFrame) -> np.ndarray:
    """Fit both models on all labelled strings: those in ``text``, and the arrays ``random``.

    The counts have one entry per pair of characters, at any corpus size.
    """
    counts = np.zeros((2, N * N))
    both = texts.select("text").unionByName(samples.select("random"), allowMissingColumns=True)
    for row in (both.mapInArrow(_count_transitions, "label int, step int, n long")
                .groupBy("label", "step").agg(F.sum("n").alias("n")).collect()):
        counts[row["label"], row["step"]] = row["n"]
    return log_odds(counts[1], counts[0])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Secrets of every text: id, base (strict spans), found (base and added spans).

    Spans are structs (kind, start, end); added ones have the kind ``random`` and never
    overlap a base span.  Null texts count as empty.  Repeated rows are kept, and other
    columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    spans = "array<struct<kind string, start int, end int>>"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scanned = written(texts.mapInArrow(
        _scan, f"id {id_type}, base {spans}, open array<struct<start int, token string>>, random array<string>"),
        "secret-candidates")
    odds = train(texts, scanned)

    def judge(batches):
        import pyarrow as pa
        for batch in batches:
            found = [base + [{"kind": ADDED_KIND, "start": t["start"], "end": t["start"] + len(t["token"])}
                             for t in tokens if odds[transitions(t["token"])].mean() >= least_ratio]
                     for base, tokens in zip(batch["base"].to_pylist(), batch["open"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["base"], pa.array(found, batch["base"].type)],
                                             names=[id_col, "base", "found"])

    return scanned.select("id", "base", "open").mapInArrow(judge, f"`{id_col}` {id_type}, base {spans}, found {spans}")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, as counts and spans."""
    return span_report(find_secrets(read_table(spark, base_dir, "documents")), "doc_id", (*KINDS, ADDED_KIND),
                       by_start=True).drop(f"n_{ADDED_KIND}")
