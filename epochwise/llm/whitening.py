"""Whitening of embeddings by their principal components.

The centred scatter matrix is summed over all partitions and factored by a Cholesky
decomposition with pivoting, which also tells its rank.  Jacobi rotations then make the
columns of the triangular factor orthogonal.  Their squared norms are the eigenvalues and
the normalised columns the components, so small eigenvalues keep their relative accuracy.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochwise.llm.vectors import complete, matrix
from epochwise.sources.tables import read_table

COMPONENTS = 32
# The stored embeddings are whitened on a grid: 64 steps a unit, moved by a million.
GRID_STEPS, GRID_OFFSET = 64, 1_000_000


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T = scatter and as many columns as the scatter's rank.

    Row i of L belongs to row i of the scatter; with the rows in pivot order, L is triangular.
    """
    rest = np.diag(scatter).copy()
    least = rest.max(initial=0.0) * len(rest) * np.finfo(float).eps
    columns = np.zeros((len(rest), 0))
    while columns.shape[1] < len(rest):
        pivot = int(rest.argmax())
        if rest[pivot] <= least:
            break
        column = (scatter[:, pivot] - columns @ columns[pivot]) / np.sqrt(rest[pivot])
        column[rest == 0] = 0.0  # earlier pivots have nothing left
        columns = np.column_stack([columns, column])
        rest = np.maximum(rest - column**2, 0.0)
        rest[pivot] = 0.0
    return columns


def orthogonal_columns(factor: np.ndarray, most_sweeps: int = 60) -> np.ndarray:
    """The factor times a rotation that makes its columns orthogonal, longest first."""
    rows = factor.T.copy()  # one row per column of the factor
    for _ in range(most_sweeps):
        turned = False
        for i in range(len(rows) - 1):
            for j in range(i + 1, len(rows)):
                a, b, both = rows[i] @ rows[i], rows[j] @ rows[j], rows[i] @ rows[j]
                if abs(both) <= 1e-15 * np.sqrt(a * b):
                    continue
                turned = True
                half = (b - a) / (2 * both)
                tangent = (1.0 if half >= 0 else -1.0) / (abs(half) + np.hypot(1.0, half))
                cosine = 1 / np.hypot(1.0, tangent)
                rows[i], rows[j] = (cosine * (rows[i] - tangent * rows[j]), cosine * (rows[j] + tangent * rows[i]))
        if not turned:
            break
    return rows[np.argsort(-(rows**2).sum(axis=1), kind="stable")].T


def _scatter(vector_col: str, means: np.ndarray):
    """Sums of products of centred entries over one partition."""
    def run(batches):
        import pyarrow as pa
        total = np.zeros((len(means), len(means)))
        for batch in batches:
            centred = matrix(batch[vector_col]) - means
            total += centred.T @ centred
        i, j = np.triu_indices(len(means))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])],
                                         names=["i", "j", "total"])
    return run


def covariance(vectors: DataFrame, vector_col: str) -> tuple[int, list, np.ndarray]:
    """Number of rows, sums per dimension (exact for whole numbers), and covariance with divisor n.

    Entries are centred before they are multiplied.  What reaches the driver depends on
    the dimensions alone.
    """
    sums = (vectors.select(F.posexplode(vector_col)).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("total"))
            .orderBy("pos").collect())
    if not sums:
        return 0, [], np.zeros((0, 0))
    n, totals = sums[0]["n"], [row["total"] for row in sums]
    cells = (vectors.select(vector_col).mapInArrow(_scatter(vector_col, np.array([t / n for t in totals])),
                                                   "i int, j int, total double")
             .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    found = np.zeros((len(totals), len(totals)))
    for i, j, total in cells:
        found[i, j] = found[j, i] = total / n
    return n, totals, found


def _project(vector_col: str, means: np.ndarray, directions: np.ndarray):
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            out = (matrix(batch[vector_col]) - means) @ directions
            values = pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), out.shape[1]).cast(pa.list_(pa.float64()))
            yield batch.append_column("whitened", values)
    return run


def whiten(vectors: DataFrame, vector_col: str = "embedding", most: int = COMPONENTS) -> tuple[DataFrame, dict]:
    """Add column ``whitened``: the vector's uncorrelated coordinates with a variance of one.

    There is one per component of positive variance, ``most`` at most, by falling variance.
    Rows without a complete vector are left out, and so are vectors shorter than the
    longest.  Repeated rows count each time.  Also returns what was fitted: n, the sums per
    dimension, and each component's share of the variance.  Without any variance, or
    without rows, no row is returned.
    """
    rows = complete(vectors, vector_col)
    n, totals, spread = covariance(rows, vector_col)
    columns = orthogonal_columns(pivoted_cholesky(spread))[:, :most]
    values = (columns**2).sum(axis=0)
    fitted = {"n": n, "sums": totals, "explained": (values / np.trace(spread) if len(values) else values).tolist()}
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", whitened array<double>"
    if not len(values):
        return rows.limit(0).withColumn("whitened", F.array().cast("array<double>")), fitted
    # Unit columns, over the deviation: the column over its squared norm.
    means = np.array([total / n for total in totals])
    return rows.mapInArrow(_project(vector_col, means, columns / values), schema), fitted


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitened coordinates of all stored embeddings, a row per vector and component.

    ``deviation`` is the exact squared distance from the mean in units of 1/n, null where a
    long cannot hold it.  ``identity_error`` measures the result: its covariance should be
    the identity.
    """
    grid = F.transform(F.col("embedding").cast("array<double>"),
                       lambda c: F.floor(GRID_STEPS * c).cast("long") + GRID_OFFSET)
    stored = complete(read_table(spark, base_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    rows, fitted = whiten(stored.select("vec_id", grid.alias("x")), "x")
    _, _, spread = covariance(rows, "whitened")
    error = float(np.abs(spread - np.eye(len(spread))).max(initial=0.0))
    n = fitted["n"]
    sums = F.lit(fitted["sums"]).cast("array<bigint>")
    deviation = F.aggregate(F.zip_with("x", sums, lambda x, total: n * x - total), F.lit(0).cast("long"),
                            lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.element_at(F.lit(fitted["explained"]).cast("array<double>"), F.col("pos") + 1)
    return (rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened"))
            .select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    F.col("col").alias("whitened"), explained.alias("explained"), F.lit(error).alias("identity_error")))
