"""Personal data in texts, found by labelers that vote.

Strict patterns give the base spans: email addresses, IP addresses, card and phone
numbers.  Looser candidates, with the base spans among them, are put to several
labelers: the strict pattern, the shape of the number, a gazetteer of known prefixes and
endings, and the words around.  Expectation-maximisation estimates from all votes of the
corpus how reliable each labeler is, and a logistic classifier trained on the resulting
probabilities decides which further candidates count.  Votes and features are small
integers, so both models train on the count of each combination over the whole corpus.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochwise.llm.spans import Span, apart, digest, joined, luhn
from epochwise.llm.storage import written
from epochwise.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("pattern", "shape", "gazetteer", "context")
YES, NO, ABSTAIN = 1, 0, -1

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Two digits with at most what may stand between the digits of one number: every number below has them.
DIGITS = re.compile(r"[0-9][ ().-]*+[0-9]")
NUMBER_LIKE = re.compile(r"(?<![0-9A-Za-z])\+?\(?[0-9][0-9 ().-]{5,24}[0-9](?![0-9A-Za-z])")
EMAIL_LIKE = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,63})+")

# Gazetteers: endings of mail domains, first digits of card issuers, country calling codes.
MAIL_ENDINGS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "eu", "it", "nl", "ch", "at")
CARD_ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35", "36", "38")
CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "39", "41", "43", "44", "45", "46", "47", "48",
                 "49", "52", "54", "55", "61", "81", "82", "86", "91")
# Words that speak for a kind or, under "other", for none.
CUES = {
    "email": ("mail", "contact", "correo", "courriel", "kontakt"),
    "ip": ("ip", "host", "server", "login", "address", "logged"),
    "card": ("card", "visa", "mastercard", "credit", "tarjeta", "carte", "karte"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "whatsapp", "telefon", "llame", "appelez"),
    "other": ("order", "invoice", "isbn", "version", "article", "page", "case", "item", "ref"),
}
WORDS_AROUND = 40


def strict_spans(text: str) -> list[Span]:
    """Base spans by kind, then start; leftmost and without overlap within a kind."""
    spans: list[Span] = []
    if "@" in text:
        free = 0
        for match in DOMAIN.finditer(text):
            before = text[free:match.start()]
            size = len(before) - len(before.rstrip(LOCAL_PART))
            if size:
                spans.append(("email", match.start() - size, match.end()))
                free = match.end()
    if DIGITS.search(text) or "." in text:
        spans += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split("."))]
    if DIGITS.search(text):
        for match in CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *match.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def _loose_spans(text: str, base: list[Span]) -> list[Span]:
    """Candidates beside the base spans, each with the kind it looks like."""
    spans: list[Span] = []
    if "@" in text or "(at)" in text or "[at]" in text:
        spans += [("email", *m.span()) for m in EMAIL_LIKE.finditer(text)]
    if DIGITS.search(text):
        for match in NUMBER_LIKE.finditer(text):
            digits = sum(map(str.isdigit, match[0]))
            if match[0].count(".") == 3 and digits <= 12 and " " not in match[0]:
                spans.append(("ip", *match.span()))
            elif 7 <= digits <= 19:
                spans.append(("card" if digits >= 13 else "phone", *match.span()))
    return apart(spans, base)


def votes(text: str, span: Span, strict: bool) -> list[int]:
    """One vote per labeler on whether the span is personal data of its kind."""
    kind, start, end = span
    found = text[start:end]
    digits = re.sub("[^0-9]", "", found)
    if kind == "email":
        shape, known = found.count("@") == 1, found.rpartition(".")[2].lower() in MAIL_ENDINGS
    elif kind == "ip":
        parts = [int(part[-4:]) for part in found.split(".") if part]
        shape, known = max(parts) <= 255 and len(parts) == 4, parts[0] not in (0, 127, 255)
    elif kind == "card":
        shape, known = 15 <= len(digits) <= 19 and luhn(digits), digits.startswith(CARD_ISSUERS)
    else:
        shape = bool(re.search(r"[0-9][ ().-]+[0-9]", found)) and 8 <= len(digits) <= 15
        known = found.startswith("+") and digits.startswith(CALLING_CODES)
    around = f"{text[max(0, start - WORDS_AROUND):start]} {text[end:end + WORDS_AROUND]}".lower()
    near = set(re.findall(r"[^\W\d_]+", around))
    context = YES if near.intersection(CUES[kind]) else NO if near.intersection(CUES["other"]) else ABSTAIN
    return [YES if strict else ABSTAIN if kind == "phone" else NO, int(shape), int(known), context]


def features(text: str, span: Span) -> list[int]:
    """What the final classifier sees besides the votes: form of the span and its place."""
    kind, start, end = span
    found = text[start:end]
    return [*(int(kind == k) for k in KINDS), int("+" in found), int("(" in found), int("-" in found),
            int(" " in found), int(start > 0 and text[start - 1].isspace()), int(text[end:end + 1].isspace())]


def reliabilities(ballots: np.ndarray, weights: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over distinct ballots.

    Returns each ballot's probability of being personal data, and per labeler the chance
    that a cast vote is right on real data and on the rest.
    """
    cast = ballots != ABSTAIN
    right = np.full((2, ballots.shape[1]), 0.8)
    prior = 0.5
    for _ in range(rounds):
        chance = [np.where(cast, np.where(ballots == YES, p, 1 - p), 1.0).prod(axis=1)
                  for p in (right[0], 1 - right[1])]
        real = prior * chance[0] / np.maximum(prior * chance[0] + (1 - prior) * chance[1], 1e-300)
        for row, share, vote in ((0, real, YES), (1, 1 - real, NO)):
            mass = (share * weights)[:, None] * cast
            # Two pseudo-votes keep a labeler that rarely votes at its starting reliability.
            right[row] = np.clip((1.6 + (mass * (ballots == vote)).sum(axis=0)) / (2 + mass.sum(axis=0)), 0.01, 0.99)
        prior = np.clip((real * weights).sum() / max(weights.sum(), 1), 0.01, 0.99)
    return real, right


def fit_classifier(rows: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression with soft targets by Newton steps; the last weight is the constant."""
    x = np.column_stack([rows, np.ones(len(rows))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weights * (p - targets)) + penalty * w
        w -= np.linalg.solve((x * (weights * p * (1 - p) + 1e-9)[:, None]).T @ x + penalty * np.eye(len(w)), slope)
    return w


def _scan(batches):
    import pyarrow as pa
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                ("base", pa.bool_()), ("votes", pa.list_(pa.int32())),
                                ("form", pa.list_(pa.int32()))]))
    for batch in batches:
        rows = []
        for text in batch["text"].to_pylist():
            text = text or ""
            base = strict_spans(text)
            rows.append([{"kind": span[0], "start": span[1], "end": span[2], "base": strict,
                          "votes": votes(text, span, strict), "form": features(text, span)}
                         for strict, found in ((True, base), (False, _loose_spans(text, base))) for span in found])
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(rows, spans)], names=["id", "spans"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       threshold: float = 0.5) -> DataFrame:
    """Personal data of every text: id, base (spans), found (base and added spans).

    Spans are structs (kind, start, end).  Null texts count as empty and have none.
    Repeated rows are kept, and other columns are not read.  Without any candidate in
    the table no classifier is needed, and all spans are empty.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    scanned = written(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _scan, f"id {id_type}, spans array<struct<kind string, start int, end int, base boolean, votes array<int>, "
               "form array<int>>>"), "span-candidates")
    # A few hundred combinations at most: votes and form are short lists of small integers.
    seen = scanned.select(F.explode("spans").alias("s")).groupBy("s.votes", "s.form").count().collect()
    span = "struct(s.kind as kind, s.start as start, s.end as end)"
    found = F.expr(f"transform(filter(spans, s -> s.base), s -> {span})")
    if not seen:
        return scanned.select(F.col("id").alias(id_col), found.alias("base"), found.alias("found"))
    ballots, forms = np.array([r["votes"] for r in seen]), np.array([r["form"] for r in seen])
    weights = np.array([r["count"] for r in seen], float)
    real, _ = reliabilities(ballots, weights)
    rows = np.column_stack([ballots == YES, ballots == NO, forms]).astype(float)
    weight = fit_classifier(rows, real, weights).tolist()
    score = " + ".join(
        [f"int(s.votes[{i}] = {YES}) * {weight[i]!r}D + int(s.votes[{i}] = {NO}) * {weight[len(LABELERS) + i]!r}D"
         for i in range(len(LABELERS))]
        + [f"s.form[{i}] * {w!r}D" for i, w in enumerate(weight[2 * len(LABELERS):-1])]
        + [f"{weight[-1]!r}D"])
    least = float(np.log(threshold / (1 - threshold)))
    return scanned.select(F.col("id").alias(id_col), found.alias("base"), F.expr(
        f"transform(filter(spans, s -> s.base or {score} >= {least}D), s -> {span})").alias("found"))


def span_report(found: DataFrame, id_col: str, kinds: tuple[str, ...], by_start: bool) -> DataFrame:
    """Counts per kind of base spans, their digest, and all spans as text."""
    def report(batches):
        import pyarrow as pa
        order = (lambda s: (s[1], kinds.index(s[0]))) if by_start else (lambda s: (kinds.index(s[0]), s[1]))
        for batch in batches:
            base, every = ([sorted(((s["kind"], s["start"], s["end"]) for s in spans), key=order)
                            for spans in batch[name].to_pylist()] for name in ("base", "found"))
            counts = [pa.array([sum(s[0] == kind for s in spans) for spans in base], pa.int64()) for kind in kinds]
            yield pa.RecordBatch.from_arrays(
                [batch[id_col], *counts, pa.array(map(digest, base), pa.string()),
                 pa.array(map(joined, every), pa.string())],
                names=[id_col, *(f"n_{kind}" for kind in kinds), "base_sha256", "spans"])

    id_type = found.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in kinds)
    return found.mapInArrow(report, f"`{id_col}` {id_type}, {counts}, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document, as counts and spans."""
    return span_report(find_personal_data(read_table(spark, base_dir, "documents")), "doc_id", KINDS, by_start=False)
