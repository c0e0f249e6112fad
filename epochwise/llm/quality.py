"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad from its own features, those of its neighbours,
and the labels next to it.  Forward-backward gives each line's chance of being good; the
mean over a document, weighted by line length, is mapped to the chance that people would
label the document good.

Only documents carry labels.  Training starts with every line labelled like its
document, then lets the field relabel the lines of bad documents and fits again.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epochwise.llm.batches import slices
from epochwise.sources.tables import read_table

# Characters that are rare in prose.
SYMBOLS = "!#$%&*+/<=>@[\\]^_`{|}~"
OWN_FEATURES = 8
MAX_TRAINING_DOCUMENTS = 4_000
LEAST_SCORE = 0.7


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features (lines x features) and length of each line; an empty text is one empty line."""
    rows, lengths = [], []
    for line in (text or "").split("\n"):
        words = line.split()
        n = max(1, len(words))
        rows.append((min(1.0, sum(map(line.count, SYMBOLS)) / n), sum(map(str.isupper, words)) / n,
                     sum(map(eq, words, words[1:])) / n, 1 - len(set(words)) / n, min(1.0, len(line) / n / 20),
                     sum(map(str.isdigit, words)) / n, 1 / n, float(not words)))
        lengths.append(len(line) + 1)
    return np.array(rows, np.float32), np.array(lengths, np.float32)


def with_neighbours(own: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after, and a constant.

    ``lengths`` gives the number of lines per document; documents follow one another.
    """
    ends = np.cumsum(lengths)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[ends - lengths], after[ends - 1] = 0, 0
    return np.hstack([own, before, after, np.ones((len(own), 1), own.dtype)])


def forward_backward(bad: np.ndarray, steps: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of "bad" per line, and the expected count of each pair of adjacent labels.

    ``bad`` is each line's score for bad against good and ``steps`` the 2 x 2 scores of
    adjacent labels.  All documents advance together, longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    own = np.exp(np.stack([np.minimum(0, -bad), np.minimum(0, bad)], axis=1).astype(float))
    move = np.exp(steps)
    ahead, behind = np.empty_like(own), np.ones_like(own)
    live = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(int(sizes[0]))]
    for t, n in enumerate(live):
        at = starts[:n] + t
        now = own[at] if t == 0 else ahead[at - 1] @ move * own[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(live) - 1, 0, -1):
        at = starts[:live[t]] + t
        now = own[at] * behind[at] @ move.T
        behind[at - 1] = now / now.sum(axis=1, keepdims=True)
    chance = ahead * behind
    chance /= chance.sum(axis=1, keepdims=True)
    inner = np.ones(len(bad), bool)
    inner[starts] = False
    later = np.flatnonzero(inner)
    pairs = ahead[later - 1][:, :, None] * move * (own[later] * behind[later])[:, None, :]
    return chance[:, 1], (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


@dataclass(frozen=True)
class QualityModel:
    """Weights of line features and label steps, and the map from line quality to a score."""

    lines: np.ndarray
    steps: np.ndarray
    slope: float
    constant: float

    def line_quality(self, own: np.ndarray, weights: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Length-weighted mean chance of good lines per document."""
        bad, _ = forward_backward(with_neighbours(own, lengths) @ self.lines, self.steps, lengths)
        starts = np.cumsum(lengths) - lengths
        return np.add.reduceat((1 - bad) * weights, starts) / np.add.reduceat(weights, starts)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Chance of a good label for each text."""
        if not texts:
            return np.zeros(0)
        parts = [line_features(text) for text in texts]
        quality = self.line_quality(np.concatenate([own for own, _ in parts]),
                                    np.concatenate([weights for _, weights in parts]),
                                    np.array([len(own) for own, _ in parts]))
        return 1 / (1 + np.exp(-(self.slope * quality + self.constant)))


def _fit_field(rows: np.ndarray, bad: np.ndarray, lengths: np.ndarray, lines: np.ndarray, steps: np.ndarray,
               rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the likelihood of the line labels by gradient steps with momentum (Adam)."""
    size = len(lines)
    value = np.concatenate([lines, steps.ravel()])
    mean, square = np.zeros_like(value), np.zeros_like(value)
    inner = np.ones(len(bad), bool)
    inner[np.cumsum(lengths) - lengths] = False
    later = np.flatnonzero(inner)
    seen = np.bincount(2 * bad[later - 1].astype(int) + bad[later].astype(int), minlength=4)
    for t in range(1, rounds + 1):
        chance, pairs = forward_backward(rows @ value[:size], value[size:].reshape(2, 2), lengths)
        slope = np.concatenate([rows.T @ (chance - bad), pairs.ravel() - seen]) / len(bad) + 1e-4 * value
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        value = value - 0.2 * mean / (1 - 0.9 ** t) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return value[:size], value[size:].reshape(2, 2)


def fit(features: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, rounds: int = 60) -> QualityModel:
    """Train on documents given as line features, with a boolean label each."""
    lengths = np.array([len(own) for own, _ in features])
    own, weights = (np.concatenate([part[i] for part in features]) for i in (0, 1))
    rows, from_bad = with_neighbours(own, lengths), np.repeat(~good, lengths)
    labels = from_bad.astype(float)
    lines, steps = np.zeros(rows.shape[1]), np.zeros((2, 2))
    for _ in range(2):
        lines, steps = _fit_field(rows, labels, lengths, lines, steps, rounds)
        labels = (from_bad & (forward_backward(rows @ lines, steps, lengths)[0] >= 0.5)).astype(float)
    model = QualityModel(lines, steps, 1.0, 0.0)
    quality = model.line_quality(own, weights, lengths)
    slope, constant = 4.0, -2.0
    for _ in range(30):  # logistic regression on one feature, by Newton steps
        chance = 1 / (1 + np.exp(-np.clip(slope * quality + constant, -30, 30)))
        x = np.stack([quality, np.ones_like(quality)])
        curve = x * (chance * (1 - chance)) @ x.T + 0.1 * np.eye(2)
        slope, constant = (slope, constant) - np.linalg.solve(curve, x @ (chance - good) + 0.1 * np.array(
            [slope, constant]))
    return QualityModel(lines, steps, float(slope), float(constant))


def is_held_out(id_column: Column) -> Column:
    """A fixed quarter of the documents, by checksum of the id, that training never sees."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _features(batches):
    import pyarrow as pa
    for batch in slices(batches, "text"):
        parts = [line_features(text) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["good"], pa.array([own.tobytes() for own, _ in parts], pa.binary()),
             pa.array([weights.tobytes() for _, weights in parts], pa.binary())], names=["good", "own", "weights"])


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_documents: int = MAX_TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on at most ``max_documents`` labelled documents outside the held-out quarter.

    The sample is the rows with the smallest hash of their id, so it does not depend on
    partitioning.  Null labels are skipped, and a document with several labels is bad if
    any says so.  Without labels of both kinds every document scores one half or the
    share of good labels.
    """
    known = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~is_held_out(F.col(id_col)))
             .groupBy(F.col(id_col).alias("id")).agg((F.min(label_col) == 1).alias("good"))
             .orderBy(F.xxhash64("id"), "id").limit(max_documents))
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(known), "id").select("good", "text")
              .mapInArrow(_features, "good boolean, own binary, weights binary").collect())
    good = np.array([row["good"] for row in sample], bool)
    if not len(good) or good.all() or not good.any():
        share = float(np.clip(good.mean(), 0.01, 0.99)) if len(good) else 0.5
        return QualityModel(np.zeros(3 * OWN_FEATURES + 1), np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))))
    return fit([(np.frombuffer(row["own"], np.float32).reshape(-1, OWN_FEATURES),
                 np.frombuffer(row["weights"], np.float32)) for row in sample], good)


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                   least_score: float = LEAST_SCORE) -> DataFrame:
    """One row per input row: id, held_out, score and predicted (1 from ``least_score`` on).

    Null and empty texts are one empty line and get a score too.  Repeated rows score
    alike; other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches):
        import pyarrow as pa
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(model.scores(batch["text"].to_pylist()))],
                                             names=["id", "score"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(score, f"id {id_type}, score double")
            .select(F.col("id").alias(id_col), is_held_out(F.col("id")).alias("held_out"), "score",
                    (F.col("score") >= least_score).cast("int").alias("predicted")))


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text",
              least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows whose text scores at least ``least_score``, with all their columns."""
    def keep(batches):
        import pyarrow as pa
        for batch in slices(batches, text_col):
            yield batch.filter(pa.array(model.scores(batch[text_col].to_pylist()) >= least_score))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the stored labels."""
    docs = read_table(spark, base_dir, "documents")
    return quality_scores(docs, train_quality(docs, read_table(spark, base_dir, "labels")))
