"""Writing job outputs: atomic overwrites through Spark's commit protocol."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, out_dir: str | None, name: str, partition_by: list | None = None) -> str | None:
    """Overwrite ``<out_dir>/<name>`` with ``df``; a rerun replaces, never appends."""
    if not out_dir:
        return None
    path = os.path.join(out_dir, name)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_csv(df: DataFrame, out_dir: str | None, name: str, partition_by: list | None = None) -> str | None:
    """Overwrite ``<out_dir>/<name>`` as CSV files with a header line."""
    if not out_dir:
        return None
    path = os.path.join(out_dir, name)
    w = df.write.mode("overwrite").option("header", True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return path
