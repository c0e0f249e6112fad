"""Removal of passages that repeat within or across documents.

Texts are cut into short phrases: at the ends of sentences and lines and, in between,
after words that a hash picks out.  The cuts depend on the words nearby and not on where
a passage starts, so all copies of a passage fall into the same phrases, but for a few
words at its ends.  Every run of several consecutive phrases is hashed, and the hashes of
the whole corpus are counted.  Only spans that occur again go on to a join that finds
each one's first occurrence; a bit filter of bounded size keeps nearly all others out of
it.  Phrases covered by any other occurrence go.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochwise.llm.batches import slices
from epochwise.llm.storage import discard, written
from epochwise.sources.tables import read_table

PHRASES = 3
LEAST_WORDS = 20
# Any so many words within a sentence hold a cut.  At most so many words at each end of a
# repeated passage can stay.
WINDOW = 5
SPACES = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
BREAKS = np.isin(np.arange(256), list(b"\n\r\v\f"))
STOPS = np.isin(np.arange(256), list(b".!?"))
#: Most bits of the filter.  A fuller filter lets more spans into the join and changes no result.
FILTER_BITS = 1 << 28
FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def phrases(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut a UTF-8 text into phrases.

    Returns the words' hashes, their first and end bytes, and the phrases' bounds: phrase
    i holds the words from bounds[i] up to bounds[i + 1].
    """
    from xxhash import xxh64_intdigest
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(SPACES[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.fromiter(map(xxh64_intdigest, text.split()), np.uint64, len(starts))
    if not len(starts):
        return hashes, starts, ends, np.zeros(1, np.int64)
    lines = np.searchsorted(np.flatnonzero(BREAKS[data]), starts)
    last = STOPS[data[ends - 1]] | np.append(lines[1:] != lines[:-1], True)
    if len(starts) >= WINDOW:
        sentence = np.cumsum(last) - last
        windows = np.flatnonzero(sentence[WINDOW - 1:] == sentence[:len(sentence) - WINDOW + 1])
        least = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)[windows].argmin(axis=1)
        last[windows + least] = True
    return hashes, starts, ends, np.append(0, np.flatnonzero(last) + 1)


def spans_of(words: list[int], least_phrases: int, least_words: int) -> list[tuple[int, int]]:
    """Shortest runs, from each start and to each end, with enough phrases and words.

    Runs are (first, last), both inclusive.
    """
    bounds = np.append(0, np.cumsum(words, dtype=np.int64))
    at = np.arange(len(bounds))
    ends = np.maximum(at + least_phrases, np.searchsorted(bounds, bounds + least_words))
    starts = np.minimum(at - least_phrases, np.searchsorted(bounds, bounds - least_words, "right") - 1)
    from_start, to_end = ends < len(bounds), starts >= 0
    runs = np.unique(np.concatenate([at[from_start] * len(bounds) + ends[from_start],
                                     starts[to_end] * len(bounds) + at[to_end]]))
    return list(zip((runs // len(bounds)).tolist(), (runs % len(bounds) - 1).tolist()))


def hash_runs(hashes: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per run of words, the same wherever the run stands."""
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(hashes), FACTOR, np.uint64)))
    inverse = np.cumprod(np.append(np.uint64(1), np.full(len(hashes), pow(FACTOR, -1, 2**64), np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers[:-1]))
    return (sums[ends] - sums[firsts]) * inverse[firsts]


def _hash_spans(least_phrases: int, least_words: int):
    def run(batches):
        import pyarrow as pa
        for batch in slices(batches, "text"):
            rows, spans, runs = [], [np.zeros(0, np.uint64)], [np.zeros((0, 2), np.int64)]
            for row, text in enumerate(batch["text"].to_pylist()):
                hashes, _, _, bounds = phrases((text or "").encode())
                found = spans_of(np.diff(bounds), least_phrases, least_words)
                if found:
                    runs.append(np.array(found))
                    spans.append(hash_runs(hashes, bounds[runs[-1][:, 0]], bounds[runs[-1][:, 1] + 1]))
                rows.append(len(found))
            firsts, lasts = np.concatenate(runs).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(spans).view(np.int64)),
                 batch["id"].take(pa.array(np.repeat(np.arange(len(rows)), rows))),
                 pa.array(firsts, pa.int32()), pa.array(lasts, pa.int32())], names=["span", "id", "first", "last"])
    return run


def _bit_filter(spans: DataFrame, most_bits: int) -> np.ndarray:
    """A bit table with one bit set per span, as 64-bit words.  Hashes are spread evenly, so one bit each will do."""
    bits = min(most_bits, 1 << max(6, int(32 * spans.count()).bit_length()))
    words = (spans.select(F.expr(f"span & {bits - 1}L").alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63L))")).alias("bits")).toArrow())
    table = np.zeros(bits // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def _may_repeat(sent):
    def run(batches):
        import pyarrow as pa
        table = sent.value
        for batch in batches:
            at = batch["span"].to_numpy().view(np.uint64) & np.uint64(64 * len(table) - 1)
            yield batch.filter(pa.array((table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)))
    return run


def without(text: str, removed: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without the phrases of the given runs, and how many those are."""
    data = text.encode()
    _, starts, ends, bounds = phrases(data)
    kept, at, count, done = [], 0, 0, 0
    for first, last in sorted(removed):
        if last < done:
            continue
        if first > done or not count:
            kept.append(data[at:starts[bounds[first]]])
        count += last + 1 - max(first, done)
        at, done = ends[bounds[last + 1] - 1], last + 1
    return b"".join([*kept, data[at:]]).decode(), count


def _remove(batches):
    import pyarrow as pa
    for batch in slices(batches, "text"):
        out = [(text, 0) if not spans else without(text or "", [(s["first"], s["last"]) for s in spans])
               for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array([text for text, _ in out], pa.string()), pa.array([n for _, n in out], pa.int32())],
            names=["id", "text", "n_removed"])


def drop_repeated_passages(docs: DataFrame, least_phrases: int = PHRASES, least_words: int = LEAST_WORDS,
                           id_col: str = "doc_id", text_col: str = "text", filter_bits: int = FILTER_BITS) -> DataFrame:
    """Texts without repeated passages: id, text, n_removed (phrases taken out).

    The first occurrence, by id and then position, stays.  Rows that share an id count
    as one document, so an exact repeat of a row loses nothing.  Null texts stay null,
    empty ones empty.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    spans = written(texts.mapInArrow(_hash_spans(least_phrases, least_words),
                                     f"span long, id {id_type}, first int, last int"), "spans")
    again = written(spans.groupBy("span").count().filter("count > 1").select("span"), "repeated-spans")
    sent = docs.sparkSession.sparkContext.broadcast(_bit_filter(again, filter_bits))
    candidates = written(spans.mapInArrow(_may_repeat(sent), spans.schema), "candidate-spans")
    discard(spans, again)
    place = F.struct("id", "first")
    repeated = (candidates.groupBy("span").agg(F.min(place).alias("kept"), F.max(place).alias("end"))
                .filter("kept != end").select("span", "kept"))
    gone = (candidates.join(repeated, "span").filter(place != F.col("kept"))
            .groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    return (texts.join(gone, texts["id"].eqNullSafe(gone["id"]), "left").select(texts["id"], "text", "spans")
            .mapInArrow(_remove, f"id {id_type}, text string, n_removed int")
            .select(F.col("id").alias(id_col), F.col("text").alias(text_col), "n_removed"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages it repeats from earlier ones."""
    return drop_repeated_passages(read_table(spark, base_dir, "documents"))
