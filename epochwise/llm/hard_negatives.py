"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are inner products of vectors of whole numbers.  Vectors lie in order of their
length, so each Arrow batch is a bucket of similar lengths.  For an anchor, the least
score that still matters gives a least cosine in the bucket, and that bounds the values
that a matching vector can have at each coordinate.  A bucket keeps sorted lists of its
coordinates; the feasible ranges of an anchor's largest coordinates are cut out of these
lists and intersected, and only what is left gets its exact score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epochwise.llm.storage import written
from epochwise.llm.vectors import complete, matrix
from epochwise.sources.tables import read_table

POSITIVES, NEGATIVES = 5, 10
#: Negatives score between these percentages of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Anchors compared in one pass over the vectors.  More anchors take more passes.
ANCHORS_PER_PASS = 20_000
FOCUS = 3
STEPS = 256


class Bucket:
    """Vectors of similar length with sorted coordinate lists."""

    def __init__(self, vectors: np.ndarray):
        lengths = np.sqrt((vectors**2).sum(axis=1))
        self.vectors, self.longest = vectors, lengths.max(initial=0.0)
        self._unit = vectors / np.where(lengths > 0, lengths, 1.0)[:, None]
        self._lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self._lists:
            order = np.argsort(self._unit[:, coordinate], kind="stable")
            self._lists[coordinate] = order, self._unit[order, coordinate]
        return self._lists[coordinate]

    def reach(self, anchor: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows that score at least ``least`` with the anchor, and their exact scores."""
        length = np.sqrt(anchor @ anchor)
        rows: np.ndarray | slice = slice(None)
        if least > 0:
            cosine = least / (length * self.longest) - 1e-9 if length * self.longest > 0 else 2.0
            if cosine > 1:
                return np.zeros(0, np.int64), np.zeros(0, np.int64)
            # A vector within the angle of the anchor is within it of each axis' angle, too.
            focus = np.argsort(-np.abs(anchor))[:FOCUS]
            angles, angle = np.arccos(np.clip(anchor[focus] / length, -1, 1)), np.arccos(max(cosine, -1.0))
            low, high = np.cos(np.minimum(angles + angle, np.pi)) - 1e-9, np.cos(np.maximum(angles - angle, 0)) + 1e-9
            cuts = [np.searchsorted(self._list(int(f))[1], [a, b]) for f, a, b in zip(focus, low, high)]
            best = int(np.argmin([b - a for a, b in cuts]))
            if 2 * (cuts[best][1] - cuts[best][0]) < len(self.vectors):
                rows = self._list(int(focus[best]))[0][slice(*cuts[best])]
                others = self._unit[np.ix_(rows, focus)]
                rows = rows[((others >= low) & (others <= high)).all(axis=1)]
        scores = (self.vectors[rows] @ anchor).astype(np.int64)
        reached = np.flatnonzero(scores >= least)
        return (reached if isinstance(rows, slice) else rows[reached]), scores[reached]


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest scores with their ids, each id once, ties by smaller id."""
    if len(scores) > 4 * most:
        near = scores >= np.partition(scores, -2 * most)[-2 * most]
        if len(np.unique(ids[near])) >= most:
            scores, ids = scores[near], ids[near]
    order = np.lexsort((ids, -scores))
    _, first = np.unique(ids[order], return_index=True)
    order = order[np.sort(first)[:most]]
    return scores[order], ids[order]


def _search(sent, most: int, same_label: bool):
    """For each anchor and score band, the best rows in each partition, in one pass over it."""
    def run(batches) -> Iterator:
        import pyarrow as pa
        anchors, bands = sent.value
        found = [[(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in band] for band in bands]
        for batch in batches:
            bucket = Bucket(matrix(batch["v"]).astype(float))
            ids, labels = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "label"))
            for a, band in enumerate(bands):
                # A full list only takes rows at least as good as its last one.
                least = [max(low, have[0][-1]) if len(have[0]) == most else low for (low, _), have in zip(band, found[a])]
                if not least:
                    continue
                rows, scores = bucket.reach(anchors["v"][a], min(least))
                fits = (labels[rows] == anchors["label"][a]) == same_label
                fits &= ids[rows] != anchors["id"][a]
                rows, scores = rows[fits], scores[fits]
                for b, (_, high) in enumerate(band):
                    here = (scores >= least[b]) & (scores <= high)
                    if here.any():
                        have = found[a][b]
                        found[a][b] = _best(np.append(have[0], scores[here]), np.append(have[1], ids[rows[here]]), most)
        out = [(anchors["id"][a], b, i, s) for a, lists in enumerate(found) for b, (scores, kept) in enumerate(lists)
               for s, i in zip(scores, kept)]
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor", "band", "other", "score"])
    return run


def _top(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "other")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def _collect(anchors: DataFrame) -> dict:
    rows = anchors.toArrow()
    return {"id": rows["id"].to_numpy(), "label": rows["label"].to_numpy(),
            "v": matrix(rows["v"].combine_chunks()).astype(float)}


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT,
                        anchors_per_pass: int = ANCHORS_PER_PASS, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding") -> DataFrame:
    """Best negatives for each anchor and positive: anchor_id, positive_id, rank, negative_id, and both scores.

    ``is_anchor`` is a condition on the rows; every row is searched.  Vectors hold whole
    numbers whose products stay below 2**53.  An anchor's positives are the other rows of
    its label with the highest scores.  Negatives have another label and a score between
    the two percentages of the positive's.  Ties go to the smaller id.  Rows without id,
    label or complete vector take no part, and rows that share an id count once in a list.
    The anchors are a stated set.  They go to the tasks about ``anchors_per_pass`` at a
    time, and each pass reads the vectors where they lie.
    """
    spark = vectors.sparkSession
    rows = complete(vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()), vector_col)
    squares = F.aggregate(vector_col, F.lit(0.0), lambda total, x: total + x * x)
    points = written(rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                                 F.col(vector_col).alias("v"), is_anchor.alias("is_anchor"), squares.alias("squares"))
                     .repartitionByRange(F.desc("squares"), "id").sortWithinPartitions(F.desc("squares")), "vectors")
    anchors = written(points.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "v")).alias("own"))
                      .select("id", "own.*"), "anchors")
    searched, lists = points.select("id", "label", "v"), "anchor long, band long, other long, score long"
    passes, results = -(-anchors.count() // anchors_per_pass), []
    for number in range(passes):
        own = _collect(anchors.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == number))
        sent = spark.sparkContext.broadcast((own, [[(-np.inf, np.inf)]] * len(own["id"])))
        best = written(_top(searched.mapInArrow(_search(sent, positives, True), lists), positives), "positives")
        bands: dict[int, list] = {i: [] for i in own["id"].tolist()}
        for row in best.orderBy("rank").select("anchor", "score").collect():
            bands[row["anchor"]].append((-(-least_percent * row["score"] // 100), most_percent * row["score"] // 100))
        sent = spark.sparkContext.broadcast((own, list(bands.values())))
        found = _top(searched.mapInArrow(_search(sent, negatives, False), lists), negatives)
        pairs = best.select("anchor", (F.col("rank") - 1).cast("long").alias("band"), F.col("other").alias("positive_id"),
                            F.col("score").alias("positive_score"))
        results.append(written(found.join(pairs, ["anchor", "band"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")), "negatives"))
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    return reduce(DataFrame.unionAll, results)


def embedding_hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every hundredth stored embedding.

    Components are rounded down to 1/256.  Every seventh row's label moves on by one, so
    that near rows with other labels exist.
    """
    stored = complete(read_table(spark, base_dir, "embeddings").select("vec_id", "label", "embedding"), "embedding")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(STEPS * x).cast("long"))
    return mine_hard_negatives(stored.select("vec_id", label.alias("label"), whole.alias("embedding")),
                               F.col("vec_id") % 100 == 0)
