"""Exact duplicate detection by deterministic block naming.

Every normalised text is cut into blocks of a fixed number of bytes.  The distinct
blocks are sorted and numbered, which gives each block an integer name.  Then adjacent
names are paired, the distinct pairs are numbered in the same way, and so on until one
name stands for the whole text.  Two texts get the same name exactly when they are
equal, because every name stands for one string only.

Blocks meet their names by a 128-bit key instead of travelling again; the operator
checks that no two distinct blocks share a key and draws new keys if they do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epochwise.llm.storage import written
from epochwise.sources.tables import read_table

BLOCK_BYTES = 4096
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _key(block: Column, draw: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * draw), block).alias("a"), F.xxhash64(block, F.lit(2 * draw + 1)).alias("b"))


def _numbered(distinct: DataFrame, order: list[str]) -> DataFrame:
    """Sort the rows of each partition and number them; numbers never repeat."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Table of (key, name) over all distinct blocks, and the draw its keys belong to."""
    cut = texts.select("body", F.explode(F.sequence(F.lit(0), _last_block(block_bytes))).alias("i"))
    block = F.substring(F.col("body"), F.col("i") * block_bytes + 1, F.lit(block_bytes))
    draw = 0
    while True:
        distinct = cut.select(block.alias("block")).distinct()
        names = written(_numbered(distinct, ["block"]).select(_key(F.col("block"), draw).alias("key"), "name"),
                        "block-names")
        if names.groupBy("key").count().filter("count > 1").isEmpty():
            return names, draw
        draw += 1


def _last_block(block_bytes: int) -> Column:
    return F.greatest(F.lit(0), F.floor((F.octet_length("body") - 1) / block_bytes)).cast("int")


def name_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: id, n_points (code points of the original text),
    text_sha256, and ``identity``, equal for equal normalised texts only.

    Null and empty texts share one identity.  Repeated rows are named like any others.
    Only the two named columns are read, so further columns cannot clash.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "body", without_white_space(F.col("text")).cast("binary"))
    names, draw = _name_blocks(texts.select("body"), block_bytes)

    # Rows get their numbers before they are cut into blocks, so all blocks of a text share one.
    rows = written(texts.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "id",
        F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_points"),
        F.sha2("body", 256).alias("text_sha256"),
        F.explode(F.sequence(F.lit(0), _last_block(block_bytes))).alias("i"), "body",
        _last_block(block_bytes).alias("last"),
    ).select("row", F.when(F.col("i") == 0, F.struct("id", "n_points", "text_sha256")).alias("doc"), "i", "last",
             _key(F.substring(F.col("body"), F.col("i") * block_bytes + 1, F.lit(block_bytes)), draw).alias("key")),
        "blocks")

    current = written(rows.join(names, "key").select("row", "i", "last", "name"), "named-0")
    done = [current.filter("last = 0").select("row", F.lit(0).alias("level"), "name")]
    level = 0
    while not (current := current.filter("last > 0")).isEmpty():
        level += 1
        pairs = current.groupBy("row", (F.col("i") / 2).cast("int").alias("i")).agg(
            F.max(F.when(F.col("i") % 2 == 0, F.col("name"))).alias("left"),
            # An odd block at the end has no partner; -1 is no name.
            F.coalesce(F.max(F.when(F.col("i") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            (F.first("last") / 2).cast("int").alias("last"))
        pair_names = written(_numbered(pairs.select("left", "right").distinct(), ["left", "right"]),
                             f"pair-names-{level}")
        current = written(pairs.join(pair_names, ["left", "right"]).select("row", "i", "last", "name"),
                          f"named-{level}")
        done.append(current.filter("last = 0").select("row", F.lit(level).alias("level"), "name"))

    identities = done[0]
    for more in done[1:]:
        identities = identities.unionAll(more)
    return (rows.filter("i = 0").select("row", "doc.*").join(identities, "row")
            .select(F.col("id").alias(id_col), "n_points", "text_sha256",
                    F.struct("level", "name").alias("identity"), "row"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups of texts that are equal without white space, and the row each group keeps.

    One row per input row: id, keep_id, group_size, kept, text_sha256.  The row with the
    longest original text stays, then the smallest id.  Null texts count as empty and
    form one group.  Of rows that repeat an id and its text, one counts as kept.  An
    empty table gives an empty result.
    """
    named = written(name_texts(docs, id_col, text_col, block_bytes), "identities")
    best = F.struct(-F.col("n_points"), F.col(id_col), F.col("row"))
    # As a table of its own, the groups leave Spark free to split a group with many rows in the join.
    groups = written(named.groupBy("identity").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("group_size")),
                     "identity-groups")
    return named.join(groups, "identity").select(
        id_col, F.col(f"best.{id_col}").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns; rows that repeat an id and its text become one."""
    rows = exact_duplicates(docs, id_col, text_col)
    ids = written(rows.groupBy(F.col(id_col).alias("known")).agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
                  .filter("not kept or n > 1"), "dropped-ids")

    def of(how: str, which: str) -> DataFrame:
        some = ids.filter(which)
        return docs.join(some, docs[id_col].eqNullSafe(some["known"]), how)

    if ids.filter("kept").isEmpty():
        return of("left_anti", "not kept")
    return of("left_anti", "true").unionAll(of("left_semi", "kept").dropDuplicates([id_col, text_col]))


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy that stays for it, compared without white space."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))
