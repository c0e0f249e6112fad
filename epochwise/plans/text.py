"""Text jobs over raw review lines: parsing, ordered split, token statistics,
vocabularies, encoded padded batches and the multimodal image-text batches."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epochwise.functions.keyed import exact_rank, u, with_quantile_bucket
from epochwise.functions.sqltext import duck_u
from epochwise.functions.text import TOKEN_PATTERN, tokenize
from epochwise.operators import text as tx
from epochwise.operators.joins import join_small
from epochwise.operators.sampling import assign_batches
from epochwise.plans._io import write_parquet
from epochwise.plans.imaging import decoded
from epochwise.session import ensure_checkpoint_dir
from epochwise.sources.tables import read_table

LINE_ORDER = ["source_file", "line_no", "pos"]


def parsed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return tx.parse_review_lines(read_table(spark, base_dir, "review_lines"))


def ok_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_lines(spark, base_dir).filter(F.col("status") == "ok")


def review_lines_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated review lines; ok rows form the clean table, invalid ones a quarantine."""
    p = parsed_lines(spark, base_dir)
    write_parquet(p.filter("status = 'ok'").drop("status"), out_dir, "reviews")
    write_parquet(p.filter(F.col("status").isin("no_tab", "bad_label")), out_dir, "reviews_quarantine")
    return p


def split_ordered(spark: SparkSession, base_dir: str, train_frac: float = 0.8,
                  block: int = 65536) -> DataFrame:
    """The first 80% of lines by (file, line number) are train, the rest test."""
    d = read_table(spark, base_dir, "review_lines").select("line_id", "source_file", "line_no")
    n = d.count()
    f = Fraction(str(train_frac))
    cut = (n * f.numerator) // f.denominator
    bucket = F.struct(F.col("source_file"), F.floor(F.col("line_no") / block))
    r = exact_rank(d, ["source_file", "line_no", "line_id"], bucket, out="_r")
    return r.select("line_id", F.when(F.col("_r") < cut, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def review_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token occurrences of all valid review texts with their file, line and position."""
    return tx.token_rows(ok_texts(spark, base_dir), ["line_id", "source_file", "line_no"])


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every token over all valid texts."""
    return review_tokens(spark, base_dir).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def _first_seen_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    v = tx.first_seen(review_tokens(spark, base_dir), LINE_ORDER)
    bucket = F.struct(F.col("first.source_file"), F.floor(F.col("first.line_no") / 4096))
    return tx.rank_first_seen(v, LINE_ORDER, bucket)


def _specials(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "token string, id bigint, n bigint")


def build_vocab(spark: SparkSession, base_dir: str, min_freq: int = 2) -> DataFrame:
    """<PAD> 0, <UNK> 1, then tokens seen at least ``min_freq`` times, dense in first-seen order."""
    v = tx.first_seen(review_tokens(spark, base_dir), LINE_ORDER).filter(F.col("n") >= min_freq)
    bucket = F.struct(F.col("first.source_file"), F.floor(F.col("first.line_no") / 4096))
    r = tx.rank_first_seen(v, LINE_ORDER, bucket)
    body = r.select("token", (F.col("rank0") + 2).alias("id"), "n")
    return _specials(spark, [("<PAD>", 0, None), ("<UNK>", 1, None)]).unionByName(body)


def build_vocab_gapped(spark: SparkSession, base_dir: str, min_freq: int = 2) -> DataFrame:
    """<unk> 0; ids 1 + first-seen rank given before dropping rare tokens, so gaps remain."""
    r = _first_seen_ranked(spark, base_dir)
    body = r.filter(F.col("n") >= min_freq).select("token", (F.col("rank0") + 1).alias("id"), "n")
    return _specials(spark, [("<unk>", 0, None)]).unionByName(body)


def sentiment_text_batches(spark: SparkSession, base_dir: str, batch: int = 8,
                           out_dir: str | None = None) -> DataFrame:
    """Valid reviews encoded with a full vocabulary and cut into shuffled padded batches."""
    parsed = parsed_lines(spark, base_dir)
    texts = parsed.filter(F.col("status") == "ok").select("line_id", "source_file", "line_no", "label", "text")
    toks = tx.token_rows(texts, ["line_id", "source_file", "line_no"])
    v = tx.first_seen(toks, LINE_ORDER)
    bucket = F.struct(F.col("first.source_file"), F.floor(F.col("first.line_no") / 4096))
    vocab = tx.rank_first_seen(v, LINE_ORDER, bucket).select("token", (F.col("rank0") + 2).alias("id"), "n")
    enc = tx.encode(toks, vocab, ["line_id"], 1)
    rows = texts.select("line_id", "label").join(enc, "line_id", "left").withColumn(
        "ids", F.coalesce(F.col("ids"), F.array().cast("array<bigint>")))
    b = assign_batches(rows, "line_id", batch, [0]).drop("epoch")
    out = tx.pad_in_batch(b, ["batch_id"]).select("line_id", "label", "batch_id", "pos", "ids", "length")
    if out_dir:
        write_parquet(parsed.filter(F.col("status").isin("no_tab", "bad_label")), out_dir, "reviews_quarantine")
        write_parquet(_specials(spark, [("<PAD>", 0, None), ("<UNK>", 1, None)]).unionByName(vocab),
                      out_dir, "vocabulary")
        write_parquet(out, out_dir, "batches")
    return out


def multimodal_batches(spark: SparkSession, base_dir: str, dataset: str = "fashion", batch: int = 8,
                       out_dir: str | None = None) -> DataFrame:
    """Fashion images joined to their class review, the review encoded, aligned padded batches."""
    imgs = decoded(spark, base_dir).filter(F.col("dataset") == dataset)
    names = read_table(spark, base_dir, "label_names").filter(F.col("dataset") == dataset).select(
        "label", "review").dropDuplicates(["label"])
    j = join_small(imgs, names, "label", "left")
    j = j.withColumn("review", F.when(F.col("review").isNull(), F.raise_error(
        F.concat(F.lit("no review for label "), F.col("label").cast("string")))).otherwise(F.col("review")))
    toks = names.select("label", F.posexplode(tokenize(F.col("review"))).alias("pos", "token"))
    v = toks.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("label", "pos")).alias("first"))
    w = Window.orderBy("first")
    # The review vocabulary comes from the small label dictionary.
    vocab = v.select("token", F.row_number().over(w).cast("bigint").alias("id"))
    enc = tx.encode(toks, vocab, ["label"], 0)
    rows = join_small(j, enc, "label", "left").withColumn(
        "ids", F.coalesce(F.col("ids"), F.array().cast("array<bigint>")))
    rows = with_quantile_bucket(rows, "image_id", "_qb")
    r = exact_rank(rows, ["image_id"], F.col("_qb"), out="_r").drop("_qb")
    r = (r.withColumn("batch_id", F.expr(f"_r div {batch}").cast("bigint"))
         .withColumn("pos", F.expr(f"_r % {batch}").cast("int")))
    out = tx.pad_in_batch(r, ["batch_id"])
    if out_dir:
        write_parquet(out.select("image_id", "batch_id", "pos", "label", "data", "ids", "length"), out_dir, "batches")
    return out.select("image_id", "label", "batch_id", "pos", "ids", "length")


def _strongest(counts: dict, k: int) -> dict:
    """At most k counters, each lowered by the largest count left out."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {t: c - cut for t, c in counts.items() if c > cut}


def _misra_gries(k: int):
    """Summarise a partition by k counters, and its number of tokens under a null token.

    Counters are cut back whenever there are over 2k, so memory is bounded by k and the
    longest text.
    """
    def summarise(batches):
        counts, total = {}, 0
        for pdf in batches:
            for tokens in pdf["tokens"]:
                total += len(tokens)
                for t in tokens:
                    counts[t] = counts.get(t, 0) + 1
                if len(counts) > 2 * k:
                    counts = _strongest(counts, k)
        counts = _strongest(counts, k)
        yield pd.DataFrame({"token": [None, *counts], "c": np.array([total, *counts.values()], dtype=np.int64)})
    return summarise


def approx_token_frequencies(spark: SparkSession, base_dir: str, support: float = 0.002,
                             epsilon: float = 0.0005) -> DataFrame:
    """Frequent tokens by mergeable Misra-Gries summaries, in one pass over the texts.

    Each partition keeps at most k = ceil(1/epsilon) counters; summaries are
    merged by summing and cutting back to k counters.  Estimates undercount by
    at most epsilon * N, so every token at ``support`` is reported and none
    below ``support - 2 * epsilon``.
    """
    import math
    k = math.ceil(1 / epsilon)
    ensure_checkpoint_dir(spark)
    toks = ok_texts(spark, base_dir).select(tokenize(F.col("text")).alias("tokens"))
    summed = toks.mapInPandas(_misra_gries(k), "token string, c bigint").groupBy("token").agg(
        F.sum("c").alias("c")).checkpoint()
    total = summed.filter("token is null").first()
    merged = summed.filter("token is not null")
    cutoff = merged.orderBy(F.desc("c")).limit(k + 1).agg(F.min("c").alias("m"), F.count(F.lit(1)).alias("cnt")).first()
    cut = cutoff["m"] if cutoff["cnt"] == k + 1 else 0
    threshold = (support - epsilon) * (total["c"] if total else 0)
    return merged.select("token", (F.col("c") - F.lit(cut)).alias("n_est")).filter(
        (F.col("n_est") > 0) & (F.col("n_est") >= threshold))


def distinct_token_estimate(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct tokens per review file."""
    t = review_tokens(spark, base_dir)
    return t.groupBy("source_file").agg(F.approx_count_distinct("token", rsd).alias("distinct_est"))


# ---------------------------------------------------------------- reference SQL

_WS = r"[\t\n\x{0B}\f\r \x{85}\p{Z}]"

PARSED_SQL = f"""
WITH s AS (SELECT *, regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS s FROM review_lines),
t AS (SELECT *, instr(s, chr(9)) AS t FROM s),
c AS (SELECT *, CASE WHEN length(s) = 0 THEN 'blank' WHEN t = 0 THEN 'no_tab'
                     WHEN NOT regexp_full_match(substr(s, 1, t - 1), '[+-]?[0-9]+') THEN 'bad_label'
                     ELSE 'ok' END AS status FROM t)
SELECT line_id, source_file, line_no, status,
       CASE WHEN status = 'ok' THEN TRY_CAST(substr(s, 1, t - 1) AS BIGINT) END AS label,
       CASE WHEN status = 'ok' THEN substr(s, t + 1) END AS text
FROM c
"""

REVIEW_LINES_INGEST_SQL = PARSED_SQL

SPLIT_ORDERED_SQL = """
SELECT line_id, CASE WHEN row_number() OVER (ORDER BY source_file, line_no, line_id) - 1
                          < (count(*) OVER () * 4) // 5 THEN 'train' ELSE 'test' END AS split
FROM review_lines
"""

TOKENS_SQL = f"""
SELECT line_id, source_file, line_no, unnest(t) AS token, generate_subscripts(t, 1) - 1 AS pos
FROM (SELECT *, regexp_extract_all(lower(text), '{TOKEN_PATTERN}') AS t FROM ({PARSED_SQL}) WHERE status = 'ok')
"""

TOKEN_COUNTS_SQL = f"SELECT token, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY token"

_FIRST_SEEN_SQL = f"""
SELECT token, count(*) AS n, min({{'source_file': source_file, 'line_no': line_no, 'pos': pos}}) AS f
FROM ({TOKENS_SQL}) GROUP BY token
"""

BUILD_VOCAB_SQL = f"""
SELECT '<PAD>' AS token, CAST(0 AS BIGINT) AS id, CAST(NULL AS BIGINT) AS n
UNION ALL SELECT '<UNK>', 1, NULL
UNION ALL SELECT token, row_number() OVER (ORDER BY f, token) + 1, n FROM ({_FIRST_SEEN_SQL}) WHERE n >= 2
"""

BUILD_VOCAB_GAPPED_SQL = f"""
SELECT '<unk>' AS token, CAST(0 AS BIGINT) AS id, CAST(NULL AS BIGINT) AS n
UNION ALL SELECT token, id, n FROM (SELECT token, n, row_number() OVER (ORDER BY f, token) AS id FROM ({_FIRST_SEEN_SQL}))
WHERE n >= 2
"""

SENTIMENT_TEXT_BATCHES_SQL = f"""
WITH v AS (SELECT token, row_number() OVER (ORDER BY f, token) + 1 AS id FROM ({_FIRST_SEEN_SQL})),
e AS (SELECT t.line_id, list(v.id ORDER BY t.pos) AS ids FROM ({TOKENS_SQL}) t JOIN v USING (token) GROUP BY t.line_id),
o AS (SELECT p.line_id, p.label, coalesce(e.ids, []::BIGINT[]) AS ids,
             row_number() OVER (ORDER BY {duck_u('batch', '0', 'p.line_id')}, p.line_id) - 1 AS rk
      FROM ({PARSED_SQL}) p LEFT JOIN e USING (line_id) WHERE p.status = 'ok'),
b AS (SELECT *, rk // 8 AS batch_id, CAST(rk % 8 AS INTEGER) AS pos, CAST(len(ids) AS INTEGER) AS length FROM o)
SELECT line_id, label, batch_id, pos,
       list_concat(ids, list_transform(range(max(length) OVER (PARTITION BY batch_id) - length), lambda x: CAST(0 AS BIGINT))) AS ids,
       length
FROM b
"""

DISTINCT_TOKEN_COUNTS_SQL = f"SELECT source_file, count(DISTINCT token) AS n FROM ({TOKENS_SQL}) GROUP BY ALL"
