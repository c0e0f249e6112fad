"""Packing documents into fixed-length training sequences by bin completion.

Documents are tokenized where they lie and cut into pieces no longer than a sequence.
How pieces combine depends on their lengths only, so the search works on the count of
pieces per length, which has at most ``capacity`` entries at any corpus size.  It takes
the longest piece left, enumerates the undominated ways to fill the rest of its
sequence, and branches over them, pruning branches that waste more than the best
packing found so far.  Pieces then look up their places in the resulting plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochwise.functions.keyed import exact_rank
from epochwise.llm.batches import slices
from epochwise.llm.storage import written
from epochwise.llm.tokens import BatchEncoder, default_ranks_file
from epochwise.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
FILLINGS_PER_STEP = 8
TRIED_PER_PIECE = 16
SEARCH_STEPS = 4_000
ROWS_PER_RANK_BUCKET = 50_000

Filling = tuple[int, ...]
Packing = list[tuple[Filling, int]]


def token_pieces(docs: DataFrame, ranks_file: str | None = None, capacity: int = CAPACITY, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with id 0 and cut it into pieces of ``capacity`` ids.

    Only the first piece of a document may be shorter.  Columns: id, piece, start,
    length, ids_crc32 and, when asked for, ids (little-endian 32-bit).  A null or empty
    text is the single id 0.
    """
    ranks_file = ranks_file or default_ranks_file()
    id_type = docs.schema[id_col].dataType.simpleString()

    def pieces(batches):
        import pyarrow as pa
        encoder = BatchEncoder(ranks_file)
        for batch in slices(batches):
            rows = []
            for doc, ids in zip(batch["id"].to_pylist(), encoder.encode_batch(batch["text"])):
                data = ids.tobytes() + END_ID.to_bytes(4, "little")
                n = len(data) // 4
                for piece, end in enumerate(range((n - 1) % capacity + 1, n + 1, capacity)):
                    start = max(0, end - capacity)
                    ids_here = data[4 * start:4 * end]
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids_here), ids_here if with_ids else None))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.field("id").type), pa.array(columns[1], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[2:5]), pa.array(columns[5], pa.binary())],
                names=["id", "piece", "start", "length", "ids_crc32", "ids"])

    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        pieces, f"id {id_type}, piece int, start long, length long, ids_crc32 long, ids binary")
    return out if with_ids else out.drop("ids")


def fillings(lengths: list[int], counts: dict[int, int], room: int, most: int = FILLINGS_PER_STEP) -> list[Filling]:
    """Undominated ways to fill ``room`` from the lengths at hand, least waste first.

    ``lengths`` is ascending and ``counts`` says how many pieces of each are left.  One
    filling dominates another when the other's pieces fit into its own.  So the longest
    single piece that fits is always a candidate, and a combination counts only if it
    leaves less room than that piece.
    """
    def longest(limit: int, chosen: Filling) -> int | None:
        at = bisect_right(lengths, limit)
        while at and chosen.count(lengths[at - 1]) >= counts[lengths[at - 1]]:
            at -= 1
        return lengths[at - 1] if at else None

    single = longest(room, ())
    if single is None:
        return [()]
    if single == room:
        return [(single,)]  # dominates every other filling
    found = {(single,): room - single}
    exact = 0

    def extend(chosen: Filling, left: int, deeper: int) -> None:
        """Try shorter pieces next, each completed by the longest that still fits."""
        nonlocal exact
        top = bisect_right(lengths, min(left, chosen[-1] if chosen else left))
        for piece in reversed(lengths[max(0, top - TRIED_PER_PIECE):top]):
            if exact >= most:
                return
            if chosen.count(piece) >= counts[piece]:
                continue
            now, rest = (*chosen, piece), left - piece
            last = longest(min(rest, piece), now)
            if last is None:
                continue
            if rest - last < room - single:
                found[(*now, last)] = rest - last
                exact += rest == last
            if deeper and rest > last:
                extend(now, rest, deeper - 1)

    for deeper in (0, 1, 2):
        extend((), room, deeper)
    return sorted(found, key=lambda filling: (found[filling], len(filling)))[:most]


def best_fit(counts: dict[int, int], capacity: int) -> Packing:
    """Best-fit decreasing over lengths: fill each sequence with the longest pieces that fit."""
    counts, packing = dict(counts), []
    lengths = sorted(counts)
    while lengths:
        bin_, left = [], capacity
        at = len(lengths)
        while at and left:
            length = lengths[at - 1]
            take = min(left // length, counts[length])
            bin_ += [length] * take
            left -= take * length
            at = min(at - 1, bisect_right(lengths, left))
        packing.append((tuple(bin_), _take(lengths, counts, tuple(bin_))))
    return packing


def _take(lengths: list[int], counts: dict[int, int], filled: Filling) -> int:
    """Fill as many sequences in this way as the counts allow, and say how many."""
    times = min(counts[length] // filled.count(length) for length in set(filled))
    for length in set(filled):
        counts[length] -= times * filled.count(length)
        if not counts[length]:
            del lengths[bisect_left(lengths, length)]
    return times


def _put_back(lengths: list[int], counts: dict[int, int], filled: Filling, times: int) -> None:
    for length in set(filled):
        if not counts[length]:
            insort(lengths, length)
        counts[length] += times * filled.count(length)


def complete_bins(counts: dict[int, int], capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> Packing:
    """Pack pieces, given as a count per length, into as few sequences as the search finds.

    Returns (lengths in a sequence, number of such sequences).  The search stops when it
    meets the lower bound of total length over capacity, or after ``steps`` fillings;
    every piece is placed either way.
    """
    counts = {length: n for length, n in counts.items() if n}
    total = sum(length * n for length, n in counts.items())
    best = best_fit(counts, capacity)
    used = sum(times for _, times in best)
    bound = -(-total // capacity)
    lengths = sorted(counts)

    def branches() -> Iterator[Filling]:
        longest = lengths[-1]
        counts[longest] -= 1
        options = fillings(lengths, counts, capacity - longest)
        counts[longest] += 1
        return iter([(longest, *filling) for filling in options])

    taken: Packing = []
    waste = 0
    opened = [branches()] if counts else []
    while opened and used > bound and steps:
        steps -= 1
        filled = next(opened[-1], None)
        if filled is None:
            opened.pop()
            if taken:
                last, times = taken.pop()
                _put_back(lengths, counts, last, times)
                waste -= times * (capacity - sum(last))
            continue
        times = _take(lengths, counts, filled)
        taken.append((filled, times))
        waste += times * (capacity - sum(filled))
        fewer = total + waste <= (used - 1) * capacity  # else no better packing can follow
        if fewer and not lengths:
            best, used = list(taken), sum(n for _, n in taken)
        opened.append(branches() if fewer and lengths else iter(()))
    return best


def placements(packing: Packing) -> list[tuple[int, ...]]:
    """Rows (length, first rank, last rank, first sequence, pieces per sequence, offset)."""
    rows, ranks, sequence = [], {}, 0
    for filled, times in packing:
        offset = 0
        for length in sorted(set(filled), reverse=True):
            each = filled.count(length)
            first = ranks.get(length, 0)
            ranks[length] = first + each * times
            rows.append((length, first, ranks[length] - 1, sequence, each, offset))
            offset += each * length
        sequence += times
    return rows


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> DataFrame:
    """Add sequence_id and offset to pieces that have ``id``, ``piece`` and ``length``.

    The plan has a few rows per distinct length, at most a few thousand, so it is
    broadcast at any corpus size.
    """
    spark = pieces.sparkSession
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        placements(complete_bins(counts, capacity, steps)),
        "length long, first long, last long, sequence long, each long, at long")
    buckets = 1 + max(counts.values(), default=0) // ROWS_PER_RANK_BUCKET
    ranked = exact_rank(pieces, ["id", "piece"], F.pmod(F.xxhash64("id", "piece"), F.lit(buckets)), ["length"], "rank")
    into = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(plan), "length").filter(F.col("rank").between(F.col("first"), F.col("last")))
            .withColumns({"sequence_id": F.col("sequence") + F.floor(into / F.col("each")),
                          "offset": F.col("at") + into % F.col("each") * F.col("length")})
            .drop("rank", "first", "last", "sequence", "each", "at"))


def pack_documents(docs: DataFrame, ranks_file: str | None = None, capacity: int = CAPACITY, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenize and pack documents: one row per piece with its sequence and offset.

    Null texts count as empty and take one id.  Repeated rows are packed like any
    others.  An empty table gives an empty result.
    """
    pieces = written(token_pieces(docs, ranks_file, capacity, id_col, text_col, with_ids), "pieces")
    columns = ["piece", "start", "length", "ids_crc32", "sequence_id", "offset"] + ["ids"] * with_ids
    return pack_pieces(pieces, capacity).select(F.col("id").alias(id_col), *columns)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))
