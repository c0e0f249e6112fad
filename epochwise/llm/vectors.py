"""Rows whose vectors can take part in exact arithmetic."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector has only finite entries and as many as the longest such vector."""
    entry = F.col(vector_col).cast("array<double>")
    sound = vectors.filter(F.size(entry) > 0).filter(
        F.forall(entry, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False))))
    width = sound.agg(F.max(F.size(vector_col))).first()[0]
    return sound.filter(F.size(vector_col) == F.lit(width))


def matrix(column) -> np.ndarray:
    """An Arrow list column of equally long vectors as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
