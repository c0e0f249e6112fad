"""Token counts under a unigram vocabulary, without building the tokens.

The vocabulary file gives the pieces.  Its own scores are merge ranks, so the pieces'
log-probabilities are estimated from how often the file's tokenizer uses them in the
documents.

An Aho-Corasick automaton finds every vocabulary piece that ends at a position.  A
dynamic program carries, per position, the best score so far and how many pieces it
took.  Of equal scores, the one whose last piece starts earlier wins, as in the public
unigram tokenizers; a character without a piece of its own costs ten more than the worst
piece and counts as its UTF-8 bytes.

No piece continues past a word's end, so texts are the sums of their words and a batch
scores each distinct word once.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochwise.llm.batches import slices
from epochwise.llm.tokens import split_words
from epochwise.sources.tables import read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
SCORE_STEPS = 2**16
WORDS_HELD = 200_000  # distinct words that a task keeps at a time


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_vocabulary(model_file: str) -> dict[str, int]:
    """Ordinary pieces of a SentencePiece file with their ids."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    return {model.id_to_piece(i): i for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


def crosses_words(pieces) -> bool:
    """Whether a piece may hold a space after another character, or a line break."""
    return any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in pieces)


def _words(texts, crossing: bool):
    """Texts with a space in front, their words, and which of them must be taken whole (Arrow arrays)."""
    import pyarrow.compute as pc
    texts = pc.fill_null(texts, "")
    texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " "))
    # Runs of spaces have pieces of their own, and \\0 marks the cuts.
    whole = pc.or_(pc.match_substring(texts, "  "), pc.match_substring(texts, "\0"))
    if crossing:
        whole = pc.greater(pc.binary_length(texts), 0)
    return texts, split_words(texts), whole


def unigram_scores(docs: DataFrame, model_file: str | None = None, text_col: str = "text") -> dict[str, float]:
    """Log-probability of each piece, from its count in all texts and one more.

    The counts have one entry per piece, at any corpus size.
    """
    model_file = model_file or default_model_file()

    def count(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        crossing = crosses_words(read_vocabulary(model_file))
        counts = np.zeros(model.get_piece_size(), np.int64)
        seen: Counter[str] = Counter()

        def add_words() -> None:
            # The tokenizer puts a space before each text: with the line break, two ids that aren't the word's.
            ids = [found[2:] for found in model.encode(["\n" + word for word in seen], num_threads=1)]
            times = np.repeat(np.fromiter(seen.values(), np.int64, len(seen)), [len(found) for found in ids])
            np.add.at(counts, np.fromiter((i for found in ids for i in found), np.int64, len(times)), times)
            seen.clear()

        for batch in slices(batches):
            texts, words, whole = _words(batch["text"], crossing)
            found = pc.value_counts(words.filter(pc.invert(whole)).flatten())
            for word, n in zip(found.field("values").to_pylist(), found.field("counts").to_pylist()):
                if word not in ("", "\n"):
                    seen[word] += n
            for ids in model.encode([t[1:] for t in texts.filter(whole).to_pylist()], num_threads=1):
                counts += np.bincount(ids, minlength=len(counts))
            if len(seen) > WORDS_HELD:
                add_words()
        add_words()
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], names=["piece", "n"])

    found = (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "piece int, n long")
             .groupBy("piece").agg(F.sum("n").alias("n")).collect())
    times = {row["piece"]: row["n"] for row in found}
    pieces = read_vocabulary(model_file)
    total = sum(times.get(i, 0) + 1 for i in pieces.values())
    # Multiples of a power of two, so that sums are exact in any order.
    return {piece: round(math.log((times.get(i, 0) + 1) / total) * SCORE_STEPS) / SCORE_STEPS
            for piece, i in pieces.items()}


class UnigramCounter:
    """Best score and piece count of single words."""

    def __init__(self, vocabulary: dict[str, float]):
        import ahocorasick
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        self._characters = {piece for piece in vocabulary if len(piece) == 1}

    def count(self, word: str) -> tuple[int, float]:
        """(pieces, score) of the best segmentation."""
        word = word.replace(" ", SPACE)
        best: list[tuple[float, int] | None] = [(0.0, 0)] + [None] * len(word)
        at = 0

        def close(upto: int) -> None:
            """Offer unknown characters up to a position; they start later than any longer piece."""
            nonlocal at
            while at < upto:
                if word[at] not in self._characters:
                    score, pieces = best[at]
                    if best[at + 1] is None or score + self._unknown > best[at + 1][0]:
                        best[at + 1] = (score + self._unknown, pieces + len(word[at].encode("utf-8", "replace")))
                at += 1

        for last, (length, score) in self._pieces.iter(word):
            close(last)
            before, pieces = best[last + 1 - length]
            # Matches that end here come longest first, so ties keep the earlier start.
            if best[last + 1] is None or before + score > best[last + 1][0]:
                best[last + 1] = (before + score, pieces + 1)
        close(len(word))
        return best[-1][1], best[-1][0]


def count_tokens(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_tokens and score of the best segmentation.

    The scores of the pieces are estimated from the same documents.

    A space is put before every text, as the vocabulary expects.  Null and empty texts
    have no tokens and score 0.  Repeated rows are counted alike; other columns are not
    read.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(unigram_scores(docs, model_file, text_col))
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches):
        import pyarrow as pa
        counter, crossing = UnigramCounter(vocabulary.value), crosses_words(vocabulary.value)
        known: dict[str, tuple[int, float]] = {}
        for batch in slices(batches):
            texts, words, whole = _words(batch["text"], crossing)
            coded = words.flatten().dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            if len(known) > WORDS_HELD:
                known.clear()
            for word in distinct:
                if word not in known:
                    known[word] = counter.count(word)
            each = np.array([known[w] for w in distinct], float).reshape(-1, 2)
            sums = np.concatenate([np.zeros((1, 2)), np.cumsum(each[coded.indices.to_numpy()], axis=0)])
            bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
            totals = sums[bounds[1:]] - sums[bounds[:-1]]
            for row in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
                totals[row] = counter.count(texts[int(row)].as_py())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(totals[:, 0].astype(np.int64)),
                                              pa.array(totals[:, 1])], names=["id", "n_tokens", "score"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(count, f"id {id_type}, n_tokens long, score double").withColumnRenamed("id", id_col))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and score of every document."""
    return count_tokens(read_table(spark, base_dir, "documents"))
