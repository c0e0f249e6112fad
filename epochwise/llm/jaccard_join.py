"""Similarity join of documents on their word shingles, by grouped prefixes.

Shingles have one fixed order, frequent ones last.  Two sets that are similar enough
share a shingle among the first few of each (their prefixes).  Documents with the same
prefix and size form one group, so the join on shingles runs over groups; group pairs of
unsuitable sizes go, and the members of the others are compared exactly.

The result says which documents hang together, so the join needs no comparison between
documents known to be connected.  It first compares every group with one group per shared
shingle, merges what is linked, and repeats this with other groups while it helps.  From the
second time on these others differ between shingles, so a large cluster whose members are
similar to only a few of each other hangs together after some turns.  Then it compares
all remaining pairs that share enough of their prefixes and are not connected yet.  Similar
sets share more than one prefix shingle unless their sizes are far apart, so few pairs ever
need their texts again.  Parity bits of the prefixes tell most pairs that differ too much
apart as soon as they meet, so loose copies of one text leave few candidates.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochwise.llm.batches import slices
from epochwise.llm.graph import components
from epochwise.llm.shingles import shingle_sets
from epochwise.llm.storage import discard, written
from epochwise.sources.tables import read_table

SHINGLE_WORDS = 4
LEAST_PERCENT = 85
#: Shingles kept as "frequent"; only the order depends on them, never the result.
FREQUENT_SHINGLES = 1 << 18
BROADCAST_NUMBERS = 4_000_000
#: Orders of the groups, dealt over the shingles, that choose the group to compare with.
HEAD_ORDERS = 16
#: 64-bit words of parity bits per prefix.
PARITY_WORDS = 4


def prefix(shingles: np.ndarray, frequent: np.ndarray, ranks: np.ndarray, least_percent: int) -> np.ndarray:
    """The shingles of which any similar set must share one: rare ones first, then frequent ones by rank."""
    n = len(shingles)
    size = n - -(-least_percent * n // 100) + 1 if n else 0
    at = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
    late = frequent[at] == shingles if len(frequent) else np.zeros(n, bool)
    return np.concatenate([shingles[~late], shingles[late][np.argsort(ranks[at[late]])]])[:size]


def least_shared(n: str, m: str, percent: int) -> str:
    """SQL for how many prefix shingles two similar sets of ``n`` and ``m`` share at least.

    Beyond the prefixes at most ceil(percent * n / 100) - 1 shingles can agree.
    """
    return (f"(ceil({percent} * ({n} + {m}) / {100 + percent}.0) "
            f"- ceil({percent} * greatest({n}, {m}) / 100.0) + 1)")


def short_prefix(n: str, percent: int) -> str:
    """SQL for how much of its prefix the smaller of two similar sets needs to share one shingle of.

    At least 2 * percent / (100 + percent) of the smaller set is shared, so fewer places
    come before the first shared shingle than in the larger set.
    """
    return f"({n} - ceil({2 * percent} * {n} / {100 + percent}.0) + 1)"


def parity_bits(shingles: str) -> str:
    """SQL for an array of ``PARITY_WORDS`` words in which every shingle flips one bit.

    Two sets differ in at least as many shingles as their words differ in bits.
    """
    flip = f"if((shiftright(s, 6) & {PARITY_WORDS - 1}) = k, shiftleft(1L, int(s & 63)), 0L)"
    return (f"transform(sequence(0, {PARITY_WORDS - 1}), "
            f"k -> aggregate({shingles}, 0L, (bits, s) -> bits ^ {flip}))")


def may_agree(left: str, right: str, n: str, m: str, percent: int) -> str:
    """SQL condition on the parity bits of two prefixes that all similar sets of ``n`` and ``m`` fulfil."""
    differ = " + ".join(f"bit_count({left}[{k}] ^ {right}[{k}])" for k in range(PARITY_WORDS))
    lengths = " + ".join(f"{size} - ceil({percent} * {size} / 100.0) + 1" for size in (n, m))
    return f"{differ} <= {lengths} - 2 * {least_shared(n, m, percent)}"


def _bounded(numbers: DataFrame) -> DataFrame:
    """A written column of numbers, marked for broadcast if it is small enough."""
    return F.broadcast(numbers) if numbers.count() <= BROADCAST_NUMBERS else numbers


def _repeated_shingles(size: int):
    """Shingles found in several different texts of a slice, with the number of pairs they make."""
    def run(batches):
        import pyarrow as pa
        for batch in slices(batches, "text"):
            sets = {shingles.tobytes(): shingles for shingles in shingle_sets(batch["text"], size)}
            shingles, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets.values()]), return_counts=True)
            several = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(shingles[several].view(np.int64)),
                                              pa.array((counts * (counts - 1))[several])], names=["shingle", "pairs"])
    return run


def frequent_shingles(texts: DataFrame, size: int, most: int = FREQUENT_SHINGLES) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` shingles that make the most pairs within slices, sorted, and their ranks, rarest first.

    A shingle in d of the documents meets itself in one of p slices about d * d / 2p
    times, so frequent ones show up at any scale while rare ones never leave their task.
    """
    rows = (texts.select("text").mapInArrow(_repeated_shingles(size), "shingle long, pairs long")
            .groupBy("shingle").agg(F.sum("pairs").alias("pairs")).filter("pairs >= 6")
            .orderBy(F.desc("pairs"), "shingle").limit(most).select("shingle").toArrow())
    shingles = rows["shingle"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], -order


def _describe(size: int, least_percent: int, frequent):
    def run(batches):
        import pyarrow as pa
        from xxhash import xxh3_128_digest
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"], size)
            prefixes = [prefix(shingles, *frequent.value, least_percent) for shingles in sets]
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])])
            values = np.concatenate([np.zeros(0, np.uint64), *prefixes]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([xxh3_128_digest(p.tobytes()) for p in prefixes], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))],
                names=["id", "n", "content", "key", "prefix"])
    return run


def _sets(size: int):
    def run(batches):
        import pyarrow as pa
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"], size)
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(
                    np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)))], names=["id", "shingles"])
    return run


def link_similar(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_shingles, component_id.

    Documents are linked when their shingle sets have a Jaccard similarity of at least
    ``least_percent``; component_id is the smallest id reachable by links.  Null, empty and
    blank texts have no shingles and no links.  Rows that share an id count as one vertex.
    Other columns are not read.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(texts, shingle_words))
    rows = written(texts.mapInArrow(_describe(shingle_words, least_percent, frequent),
                                    f"id {id_type}, n long, content binary, key binary, prefix array<long>"), "prefixes")

    # Equal sets are one vertex, named by their smallest id; equal prefixes are one group.
    filled = rows.filter("n > 0")
    vertices = written(filled.groupBy("content").agg(
        F.min("id").alias("v"), F.first("n").alias("n"), F.first("key").alias("key")), "vertices")
    groups = written(filled.groupBy("n", "key").agg(F.min("id").alias("g"), F.first("prefix").alias("prefix"))
                     .select("g", "n", "prefix"), "groups")
    posted = groups.select("g", "n", F.posexplode("prefix").alias("at", "shingle"))
    shared = written(posted.groupBy("shingle").count().filter("count > 1").select("shingle"), "shared-shingles")
    postings = written(posted.join(_bounded(shared), "shingle"), "postings")
    members = written(vertices.join(vertices.groupBy("n", "key").agg(F.min("v").alias("g"), F.count("*").alias("k")),
                                    ["n", "key"]).select("v", "g", "n", "k"), "members")
    discard(shared)

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are similar, by the whole sets of both."""
        pairs = written(pairs, "pairs")
        wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("v")).distinct(), "compared")
        sets = written(texts.join(_bounded(wanted), F.col("id") == F.col("v"), "left_semi")
                       .mapInArrow(_sets(shingle_words), f"id {id_type}, shingles array<long>"), "sets")
        both, sizes = F.size(F.array_intersect("left", "right")), F.size("left") + F.size("right")
        links = written(pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
                        .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
                        .filter(100 * both >= least_percent * (sizes - both)).select("a", "b"), "links")
        discard(pairs, wanted, sets)
        return links

    def alike(pairs: DataFrame) -> DataFrame:
        """The pairs (g, h) of groups, with sizes n and m, that share enough of their prefixes."""
        return (pairs.join(groups.select("g", F.col("prefix").alias("left")), "g")
                .join(groups.select(F.col("g").alias("h"), F.col("prefix").alias("right")), "h")
                .filter(F.size(F.array_intersect("left", "right")) >= F.expr(enough)).select("g", "h"))

    fits = f"100 * least(n, m) >= {least_percent} * greatest(n, m)"
    enough = least_shared("n", "m", least_percent)
    # Within a group, the first vertex stands for the others.
    found = verified(members.filter("v != g").select(F.col("g").alias("a"), F.col("v").alias("b")))
    merged = components(found)
    turn, most, links = 0, 0, 0
    while 10 * links >= most:
        turn += 1
        if turn > 1:
            discard(placed)
        orders = HEAD_ORDERS if turn > 1 else 1
        placed = written(postings.join(merged, F.col("g") == F.col("id"), "left")
                         .select("shingle", "at", "g", "n", F.coalesce("component", "g").alias("c")), "placed")
        order = F.xxhash64("g", F.lit(turn), F.pmod("shingle", F.lit(orders)))
        heads = written(placed.groupBy("shingle").agg(
            F.min(F.struct(order, "g", F.col("n").alias("m"), "c")).alias("head"),
            F.min("c").alias("low"), F.max("c").alias("high")).filter("low != high")
            .select("shingle", F.col("head.g").alias("a"), "head.m", F.col("head.c").alias("d")), "heads")
        # Each order meets its part of the shared shingles, and another head may hide some: half will do here.
        met = (placed.join(heads, "shingle").filter(f"c != d and {fits}")
               .groupBy("g", F.col("a").alias("h"), "n", "m").count().filter(f"{2 * orders} * count >= {enough}"))
        found = verified(alike(met).toDF("a", "b"))
        discard(heads)
        links = found.count()
        most = max(most, links)
        if not links:
            break
        merged = components(merged.select(F.col("id").alias("a"), F.col("component").alias("b")).unionAll(found))

    # What is left: groups that share a shingle but hang together by no link so far.
    where = written(members.join(merged, F.col("v") == F.col("id"), "left").select(
        "v", "g", "k", F.coalesce("component", "v").alias("c")), "where")
    placed_last, placed = placed, placed.drop("c").join(where.groupBy("g").agg(F.min("c").alias("c"), F.max("c").alias("c_high")), "g")
    several = placed.groupBy("shingle").agg(F.min("c").alias("low"), F.max("c_high").alias("high")).filter("low != high")
    open_ = written(placed.join(several.select("shingle"), "shingle")
                    .join(groups.select("g", "prefix", F.expr(parity_bits("prefix")).alias("bits")), "g")
                    .withColumn("before", F.expr("get(prefix, at - 1)")).drop("prefix"), "open")
    smaller = open_.filter(F.col("at") < F.expr(short_prefix("n", least_percent)))
    met = (smaller.join(open_.select("shingle", F.col("g").alias("h"), F.col("n").alias("m"),
                                     F.col("c").alias("d"), F.col("c_high").alias("d_high"),
                                     F.col("bits").alias("other"), F.col("before").alias("ahead")), "shingle")
           # Two groups with the same shingle before this one have met there.
           .filter(f"(n < m or n = m and g < h) and {fits} and not (c = d and c = c_high and d = d_high) "
                   f"and coalesce(before != ahead, true) and {may_agree('bits', 'other', 'n', 'm', least_percent)}")
           .select("g", "h", "n", "m").distinct())
    group_pairs = alike(met).unionAll(where.filter("k > 1 and v = g").select("g", F.col("g").alias("h")))
    found = verified(group_pairs.join(where.select(F.col("v").alias("a"), "g", F.col("c").alias("c1")), "g")
                     .join(where.select(F.col("v").alias("b"), F.col("g").alias("h"), F.col("c").alias("c2")), "h")
                     .filter("c1 != c2 and (g != h or a < b)").select("a", "b"))
    discard(postings, placed_last, open_, groups)
    if not found.isEmpty():
        merged = components(merged.select(F.col("id").alias("a"), F.col("component").alias("b")).unionAll(found))

    named = vertices.join(merged, F.col("v") == F.col("id"), "left").select(
        "content", F.coalesce("component", "v").alias("component_id"))
    return (rows.select("id", "n", F.when(F.col("n") > 0, F.col("content")).alias("content")).join(named, "content", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def keep_one_of_similar(docs: DataFrame, shingle_words: int, least_percent: int, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """The rows with the smallest id of each group of similar documents, with all their columns."""
    gone = (link_similar(docs, shingle_words, least_percent, id_col, text_col)
            .filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("gone")).distinct())
    return docs.join(gone, docs[id_col] == gone["gone"], "left_anti")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return link_similar(read_table(spark, base_dir, "documents"))
