"""Text operators: review-line parsing, token statistics, vocabularies and encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epochwise.functions.keyed import exact_rank
from epochwise.functions.text import strip_ws, tokenize

LABEL_PATTERN = r"^[+-]?[0-9]+\z"


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Validate '<label>\\t<text>' lines: status blank, no_tab, bad_label or ok.

    For ok lines ``label`` is the integer before the first tab and ``text`` all
    that follows it (later tabs kept); other lines carry NULLs.
    """
    s = strip_ws(F.col("line"))
    d = lines.withColumn("_s", s).withColumn("_t", F.instr(F.col("_s"), "\t"))
    head = F.substring(F.col("_s"), F.lit(1), F.col("_t") - 1)
    status = (F.when(F.length("_s") == 0, F.lit("blank"))
              .when(F.col("_t") == 0, F.lit("no_tab"))
              .when(~head.rlike(LABEL_PATTERN), F.lit("bad_label"))
              .otherwise(F.lit("ok")))
    d = d.withColumn("status", status)
    ok = F.col("status") == "ok"
    return d.select("line_id", "source_file", "line_no", "status",
                    F.when(ok, head.try_cast("bigint")).alias("label"),
                    F.when(ok, F.expr("substring(_s, _t + 1)")).alias("text"))


def token_rows(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """One row per token occurrence: keys, pos (0-based in the text), token."""
    return texts.select(*keys, F.posexplode(tokenize(F.col(text_col))).alias("pos", "token"))


def first_seen(tokens: DataFrame, order: list[str]) -> DataFrame:
    """Per distinct token: occurrence count ``n`` and its first occurrence ``first``."""
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"),
                                       F.min(F.struct(*order)).alias("first"))


def rank_first_seen(vocab: DataFrame, order: list[str], bucket: Column) -> DataFrame:
    """Exact 0-based rank of tokens by first occurrence (``bucket`` monotone in that order)."""
    return exact_rank(vocab, [F.col(f"first.{c}") for c in order] + ["token"], bucket, out="rank0")


def encode(tokens: DataFrame, vocab: DataFrame, keys: list[str], unknown_id: int) -> DataFrame:
    """Token ids in text order per key; unknown tokens map to ``unknown_id``."""
    j = tokens.join(vocab.select("token", "id"), "token", "left")
    ids = F.coalesce(F.col("id"), F.lit(unknown_id)).cast("bigint")
    g = j.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("pos", ids.alias("id")))).alias("s"))
    return g.select(*keys, F.transform("s", lambda x: x["id"]).alias("ids"))


def pad_in_batch(df: DataFrame, batch_cols: list[str], ids: str = "ids") -> DataFrame:
    """Right-pad ``ids`` with 0 to the longest sequence of its batch; keep the length."""
    w = Window.partitionBy(*batch_cols)
    d = df.withColumn("length", F.size(ids).cast("int")).withColumn("_mx", F.max("length").over(w))
    return d.withColumn(ids, F.concat(F.col(ids), F.array_repeat(F.lit(0).cast("bigint"),
                                                                  F.col("_mx") - F.col("length")))).drop("_mx")
