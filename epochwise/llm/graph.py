"""Connected components of an undirected graph, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochwise.llm.storage import discard, written


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours to the smallest vertex around; the larger ones, or all and the centre."""
    both = edges.select("a", "b").unionAll(edges.select(F.col("b"), F.col("a"))).toDF("a", "b")
    if not larger_only:
        both = both.filter("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = both.join(least, "a")
    if larger_only:
        return linked.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return (linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionAll(least.select("a", F.col("least").alias("b"))).filter("a != b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """For edges (a, b): one row (id, component) per vertex but the smallest of each component.

    ``component`` is the smallest vertex that can be reached.  Every round keeps one row
    per vertex and neighbour at most, in tables, and at the end all edges form stars.
    """
    def mark(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    stars = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a != b").distinct(), "edges")
    seen = mark(stars)
    while seen[0]:
        old, stars = stars, written(_towards_smallest(_towards_smallest(stars, True), False), "stars")
        discard(old)
        before, seen = seen, mark(stars)
        if seen == before:
            break
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
