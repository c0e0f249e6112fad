"""Benchmark passages that leaked into documents.

Windows of an item's size get 64-bit SimHash fingerprints in which every benchmark
shingle weighs as much as in the final similarity.  Fingerprints are cut into eight
blocks, and items are indexed under every block value up to one bit away.  Two
fingerprints within 15 bits agree up to one bit in some block, so the index finds all
items within that radius of a window.  The share of the item's shingle weight found in
the window then decides.

Windows lie where a document shares a five-word shingle with the benchmark; elsewhere the
similarity is 0.  Which item it may be is left to the index.

All of it is DataFrame expressions, so the work stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epochwise.llm.storage import written
from epochwise.sources.tables import read_table

WORDS = 5
LEAST_SIMILARITY = 0.8
#: At a similarity of 0.8 about 9 of 64 bits differ.
BLOCKS, FLIPS = 8, 1
RADIUS = BLOCKS * (FLIPS + 1) - 1
#: Weight of a shingle that only one item has; one that k items have weighs a k-th of it.
FULL_WEIGHT = 240
BROADCAST_SHINGLES = 1_000_000


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingle(words: str, at: str) -> Column:
    return F.expr(f"xxhash64({', '.join(f'get({words}, {at} + {i})' for i in range(WORDS))})")


def _starts(words: str) -> str:
    """Where a shingle can start; nowhere in shorter arrays."""
    return f"if(size({words}) >= {WORDS}, sequence(0, size({words}) - {WORDS}), array())"


def _shingles(words: str) -> Column:
    """Distinct shingles of an array of words."""
    one = f"xxhash64({', '.join(f'get({words}, i + {k})' for k in range(WORDS))})"
    return F.expr(f"array_distinct(transform({_starts(words)}, i -> {one}))")


def fingerprints(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """One SimHash ``print`` per key, from rows of keys, shingle hash ``s`` and whole-number ``weight``.

    A bit is set if shingles with at least half of the weight have it.  Each sum counts
    two bits, in its upper and lower half.
    """
    lanes = [F.sum(F.expr(f"(shiftrightunsigned(s, {k}) & 4294967297L) * weight")).alias(f"lane{k}") for k in range(32)]
    bits = [f"if(2 * (lane{k} & 4294967295L) >= total, {1 << k}L, 0L) | "
            f"if(2 * shiftrightunsigned(lane{k}, 32) >= total, shiftleft({1 << k}L, 32), 0L)" for k in range(32)]
    return shingles.groupBy(*keys).agg(F.sum("weight").alias("total"), *lanes).select(*keys, F.expr(" | ".join(bits)).alias("print"))


def _blocks(prints: DataFrame, flips: int) -> DataFrame:
    """A row for each block of a fingerprint and each value up to ``flips`` (0 or 1) bits away from it."""
    changes = "array(0, 1, 2, 4, 8, 16, 32, 64, 128)" if flips else "array(0)"
    return (prints.select("*", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block"))
            .select("*", F.explode(F.expr(f"transform({changes}, c -> c ^ int(shiftrightunsigned(print, 8 * block) & 255L))"))
                    .alias("bits")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_similarity: float = LEAST_SIMILARITY,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: id, item, similarity, start.

    ``start`` is the first word of the best window (from 0).  The similarity is the share
    of the item's shingles found there; a shingle that several items have weighs less.
    Null and empty texts, and items under five words, match nothing.  Repeated rows give
    one pair.  Other columns are not read.
    """
    # Each step is written, because the optimizer would repeat it inside the next one's loops.
    items = written(benchmark.select(F.col(item_col).alias("item"), words_of(F.col(item_text_col)).alias("w")),
                    "item-words")
    items = written(items.filter(F.size("w") >= WORDS).withColumn("shingles", _shingles("w")), "items")
    own = items.select("item", F.size("w").alias("m"), F.explode("shingles").alias("s"))
    weights = written(own.groupBy("s").agg((1 / F.countDistinct("item")).alias("share")).withColumn(
        "weight", F.greatest(F.lit(1), F.round(F.col("share") * FULL_WEIGHT)).cast("long")), "shingle-weights")
    weighed = own.join(weights, "s")
    index = _blocks(fingerprints(weighed, ["item", "m"]), FLIPS).select("item", "m", "block", "bits", F.col("print").alias("near"))
    indexed = written(items.join(weighed.groupBy("item").agg(
        F.map_from_entries(F.collect_set(F.struct("s", "share"))).alias("weights"),
        F.sum("share").alias("total")), "item").select("item", F.col("shingles").alias("own"), "weights", "total"), "item-index")
    places = written(items.select("w", F.explode(F.expr(_starts("w"))).alias("j"))
                     .select(_shingle("w", "j").alias("s"), "j", F.size("w").alias("m"),
                             F.expr("get(w, j - 1)").alias("before")).distinct(), "benchmark-shingles")
    few = places.count() <= BROADCAST_SHINGLES

    texts = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("w")).filter(F.size("w") >= WORDS)
    met = (texts.select("id", "w", F.explode(F.expr(_starts("w"))).alias("i"))
           .withColumn("s", _shingle("w", "i")).join(F.broadcast(places) if few else places, "s")
           # A run of shared words counts once, at its start.
           .filter("j = 0 or i = 0 or get(w, i - 1) != before")
           .select("id", "m", (F.col("i") - F.col("j")).alias("start"),
                   F.expr("slice(w, greatest(i - j, 0) + 1, m + least(i - j, 0))").alias("window")))
    windows = written(met.filter(F.size("window") >= WORDS).groupBy("id", "m", "start")
                      .agg(F.first(_shingles("window")).alias("shingles")), "windows")

    known = (windows.select("id", "m", "start", F.explode("shingles").alias("s"))
             .join(F.broadcast(weights) if few else weights, "s"))
    near = (_blocks(fingerprints(known, ["id", "m", "start"]), 0)
            .join(F.broadcast(index) if few else index, ["m", "block", "bits"])
            .filter(f"bit_count(print ^ near) <= {RADIUS}").select("id", "m", "start", "item").distinct())
    # Looking up a weight takes a walk through the map, so only shared shingles are looked up.
    found = F.expr("aggregate(array_intersect(shingles, own), 0D, (sum, s) -> sum + weights[s]) / total")
    return (windows.join(near, ["id", "m", "start"]).join(F.broadcast(indexed) if few else indexed, "item")
            .withColumn("similarity", found).filter(F.col("similarity") >= least_similarity - 1e-9)
            .groupBy("id", "item").agg(F.max(F.struct("similarity", (-F.greatest("start", F.lit(0))).alias("back"))).alias("best"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.similarity",
                    (-F.col("best.back")).alias("start")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows whose text contains no benchmark item, with all their columns."""
    leaked = find_leaks(docs, benchmark, id_col=id_col, text_col=text_col).select(F.col(id_col).alias("leaked")).distinct()
    return docs.join(leaked, docs[id_col].eqNullSafe(leaked["leaked"]), "left_anti")


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of a stored document and a benchmark item found in it."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
