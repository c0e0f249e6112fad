"""A hidden Markov language model: latent states that persist along a text, each with its own words.

The base is an additive unigram model over every word of the training texts.  Common words
are classes of their own; all others are classed by their ending.  A state is a
distribution over classes, and within a class words keep their base shares, so

    P(word | state) = P(class | state) * base(word) / base(class)

and a text's likelihood is its base likelihood times a factor that the forward recursion
finds from the classes alone.  Word counts live in tables that grow with the corpus; what
the tasks need at hand has a fixed size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epochwise.llm.batches import slices
from epochwise.llm.storage import written
from epochwise.llm.words import batch_words
from epochwise.sources.tables import read_table

STATES, ROUNDS = 8, 4
ADDED = 0.1
#: A word is a class of its own if it is at least one in so many tokens, so there are no more such words than that.
CLASS_SHARE = 50_000
#: Words at least this common have their counts at hand; those of all others are joined.
KNOWN_SHARE = 1_000_000
ENDINGS = 15_000
#: Share of the base in each state's class distribution.
BASE_SHARE = 0.02
#: Longer texts are trained on in pieces of so many tokens.  They are scored whole.
PIECE = 512
END = ""


def _words_and_endings(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of each distinct word, and the texts' words as in ``batch_words``."""
    import pyarrow as pa
    import pyarrow.compute as pc
    from xxhash import xxh3_64_intdigest
    distinct, codes, bounds = batch_words(texts)
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct)).view(np.int64)
    ends = pc.utf8_slice_codeunits(pc.utf8_reverse(pa.array(distinct, pa.string())), 0, 3).dictionary_encode()
    kinds = np.fromiter((xxh3_64_intdigest(e) % ENDINGS for e in ends.dictionary.to_pylist()), np.int32, len(ends.dictionary))
    return hashes, kinds[ends.indices.to_numpy()], codes, bounds


def _end() -> tuple[int, int]:
    from xxhash import xxh3_64_intdigest
    value = xxh3_64_intdigest(END)
    return int(np.uint64(value).astype(np.int64)), value % ENDINGS


def _count(batches):
    import pyarrow as pa
    for batch in slices(batches, "text", rows=20_000, most_bytes=32 << 20):
        hashes, endings, codes, _ = _words_and_endings(batch["text"])
        counts = np.bincount(codes, minlength=len(hashes))
        seen, (end, ending) = counts > 0, _end()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(hashes[seen], end)), pa.array(np.append(endings[seen], ending).astype(np.int32)),
             pa.array(np.append(counts[seen], batch.num_rows))], names=["word", "ending", "count"])


@dataclass
class Lexicon:
    """Sizes of the training texts, the common words, and each class' share of the base model."""

    tokens: int
    words: int
    hashes: np.ndarray  # of the common words, sorted
    counts: np.ndarray
    classes: np.ndarray  # -1 where the ending decides
    shares: np.ndarray  # endings first, then common words

    def base(self, counts: np.ndarray) -> np.ndarray:
        return (counts + ADDED) / (self.tokens + ADDED * (self.words + 1))


def _lexicon(counts: DataFrame) -> Lexicon:
    tokens, words = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    common = counts.filter(F.col("count") * KNOWN_SHARE >= tokens).select("word", "count").orderBy("word").toArrow()
    hashes, numbers = common["word"].to_numpy(), common["count"].to_numpy()
    own = numbers * CLASS_SHARE >= tokens
    classes = np.where(own, ENDINGS + np.cumsum(own) - 1, -1)
    found = Lexicon(tokens, words, hashes, numbers, classes, np.zeros(0))
    # Every ending also keeps room for one word that was never seen.
    endings = np.full(ENDINGS, ADDED)
    for row in (counts.filter(F.col("count") * CLASS_SHARE < tokens).groupBy("ending")
                .agg(F.sum(F.col("count") + ADDED).alias("weight")).collect()):
        endings[row["ending"]] += row["weight"]
    found.shares = np.append(endings / (tokens + ADDED * (words + 1)), found.base(numbers[own]))
    return found


def _encode(lexicon):
    """Class codes of each text, its base score over common words, and its other words with their numbers."""
    def run(batches):
        import pyarrow as pa
        known = lexicon.value
        logs = np.log10(known.base(known.counts))
        end, ending = _end()
        for batch in slices(batches, "text"):
            hashes, endings, codes, bounds = _words_and_endings(batch["text"])
            # The end of a text is one more word behind each.
            hashes, endings = np.append(hashes, end), np.append(endings, ending)
            codes = np.insert(codes, bounds[1:], len(hashes) - 1)
            bounds = bounds + np.arange(len(bounds))
            at = np.searchsorted(known.hashes, hashes)
            at[at == len(known.hashes)] = 0
            common = known.hashes[at] == hashes if len(known.hashes) else np.zeros(len(hashes), bool)
            classes, values = endings.copy(), np.zeros(len(hashes))
            values[common] = logs[at[common]]
            own = common.copy()
            own[common] = known.classes[at[common]] >= 0
            classes[own] = known.classes[at[own]]
            text = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            here = common[codes]
            pairs, times = np.unique(text[~here] * len(hashes) + codes[~here], return_counts=True)
            offsets = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(hashes))
            encoded, cuts = classes[codes].astype("<u2").tobytes(), (2 * bounds).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["id"], batch["learned"], pa.array(np.diff(bounds)),
                 pa.array(np.bincount(text, here, batch.num_rows).astype(np.int64)),
                 pa.array(np.bincount(text, values[codes], batch.num_rows)),
                 pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(cuts), pa.py_buffer(encoded)]),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[pairs % len(hashes)])),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(times, pa.int32()))],
                names=["row", "id", "learned", "n_tokens", "n_common", "common_score", "classes", "others", "times"])
    return run


@dataclass
class States:
    """First-state chances, transitions, and each class' likelihood ratio of state to base."""

    first: np.ndarray
    steps: np.ndarray
    ratios: np.ndarray


def _start(shares: np.ndarray, states: int) -> States:
    """States that last, with classes moved a little from the base by a fixed seed."""
    ratios = np.random.default_rng(0).lognormal(0, 0.5, (len(shares), states))
    return States(np.full(states, 1 / states), 0.9 * np.eye(states) + 0.1 / states,
                  ratios / (shares @ ratios) * shares.sum())


class Chains:
    """Sequences laid out step by step, longest first, so that one step is one array operation."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[self.order], lengths[self.order]
        # How many sequences reach each step.
        self.active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths.max(initial=0)), "right")
        self.offsets = np.append(0, np.cumsum(self.active))
        self._starts = starts

    def places(self) -> np.ndarray:
        """Where in the input each entry of the layout comes from."""
        return (np.concatenate([self._starts[:k] + t for t, k in enumerate(self.active)])
                if len(self.active) else np.zeros(0, np.int64))


def log_factor(classes: np.ndarray, bounds: np.ndarray, model: States) -> np.ndarray:
    """log10 of each sequence's likelihood over its base likelihood, by the scaled forward recursion."""
    chains = Chains(bounds[:-1], np.diff(bounds))
    emitted = classes[chains.places()]
    total = np.zeros(len(bounds) - 1)
    now = None
    for k, low in zip(chains.active, chains.offsets):
        now = (model.first if now is None else now[:k] @ model.steps) * model.ratios[emitted[low:low + k]]
        scale = now.sum(axis=1)
        now /= scale[:, None]
        total[:k] += np.log10(scale)
    out = np.zeros_like(total)
    out[chains.order] = total
    return out


def expected_counts(classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, model: States) -> States:
    """Expected first states, transitions and emissions: the E-step of Baum and Welch."""
    chains = Chains(starts, lengths)
    emitted = classes[chains.places()]
    ratios = model.ratios[emitted]
    chances, scales = np.empty_like(ratios), np.empty((len(ratios), 1))
    now = None
    for k, low in zip(chains.active, chains.offsets):
        now = (model.first if now is None else now[:k] @ model.steps) * ratios[low:low + k]
        scales[low:low + k] = now.sum(axis=1, keepdims=True)
        now /= scales[low:low + k]
        chances[low:low + k] = now
    steps, later = np.zeros_like(model.steps), np.ones((len(starts), len(model.first)))
    for t in range(len(chains.active) - 1, 0, -1):
        k, low, before = chains.active[t], chains.offsets[t], chains.offsets[t - 1]
        after = ratios[low:low + k] * later[:k] / scales[low:low + k]
        chances[low:low + k] *= later[:k]
        steps += chances[before:before + k].T @ after
        later[:k] = after @ model.steps.T
    chances[:len(starts)] *= later
    weights = np.stack([np.bincount(emitted, chances[:, h], len(model.ratios)) for h in range(len(model.first))], axis=1)
    return States(chances[:len(starts)].sum(axis=0), steps * model.steps, weights)


def _expect(sent):
    """Expected counts over one partition: a row per class, and then one per state for the transitions."""
    def run(batches):
        import pyarrow as pa
        model = sent.value
        total = np.zeros((len(model.ratios) + len(model.first) + 1, len(model.first)))
        for batch in slices(batches, "classes", most_bytes=1 << 20):
            codes = np.frombuffer(b"".join(batch["classes"].to_pylist()), "<u2")
            bounds = np.append(0, np.cumsum(batch["n_tokens"].to_numpy()))
            starts = np.concatenate([np.arange(a, b, PIECE) for a, b in zip(bounds, bounds[1:])])
            found = expected_counts(codes, starts, np.diff(np.append(starts, bounds[-1])), model)
            total += np.vstack([found.ratios, found.steps, found.first])
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), *map(pa.array, total[rows].T.copy())],
                                         names=["at", *(f"s{h}" for h in range(total.shape[1]))])
    return run


def _train(encoded: DataFrame, shares: np.ndarray, states: int, rounds: int) -> States:
    """Rounds of Baum and Welch over all training texts, counts added up across partitions."""
    context, model = encoded.sparkSession.sparkContext, _start(shares, states)
    names = [f"s{h}" for h in range(states)]
    texts = encoded.filter("learned").select("classes", "n_tokens")
    for _ in range(rounds):
        rows = (texts.mapInArrow(_expect(context.broadcast(model)), f"at int, {', '.join(f'{n} double' for n in names)}")
                .groupBy("at").agg(*(F.sum(n).alias(n) for n in names)).toArrow())
        total = np.zeros((len(shares) + states + 1, states))
        total[rows["at"].to_numpy()] = np.stack([rows[n].to_numpy() for n in names], axis=1)
        emitted, steps, first = total[:len(shares)], total[len(shares):-1] + 1, total[-1] + 1
        base = (shares / shares.sum())[:, None]
        mixed = (1 - BASE_SHARE) * (emitted + base) / (emitted.sum(axis=0) + 1) + BASE_SHARE * base
        model = States(first / first.sum(), steps / steps.sum(axis=1, keepdims=True), mixed / shares[:, None])
    return model


def _score(sent):
    def run(batches):
        import pyarrow as pa
        for batch in slices(batches, "classes", most_bytes=2 << 20):
            codes = np.frombuffer(b"".join(batch["classes"].to_pylist()), "<u2")
            bounds = np.append(0, np.cumsum(batch["n_tokens"].to_numpy()))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("row", "id", "learned", "n_tokens", "n_common", "common_score")),
                 pa.array(log_factor(codes, bounds, sent.value))],
                names=["row", "id", "learned", "n_tokens", "n_common", "common_score", "factor"])
    return run


def score_texts(docs: DataFrame, learned: Column, states: int = STATES, rounds: int = ROUNDS, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Train on the rows where ``learned`` holds and score all of them, a row for each.

    Columns: id, learned, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score and score, both log10 probabilities of the whole text.  Words are runs
    without ASCII white space in ASCII lower case, told apart by 64-bit hashes, and every
    text has an end token.  A null text counts as empty, and a null condition as false.
    Repeated rows count and are scored each time.  Without training texts both scores are
    those of a model in which every word is unseen.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.coalesce(learned, F.lit(False)).alias("learned"), F.col(text_col).alias("text"))
    counts = written(texts.filter("learned").select("text").mapInArrow(_count, "word long, ending int, count long")
                     .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("count").alias("count")), "word-counts")
    lexicon = _lexicon(counts)
    context = docs.sparkSession.sparkContext
    kept = f"row long, id {id_type}, learned boolean, n_tokens long, n_common long, common_score double"
    encoded = written(texts.mapInArrow(_encode(context.broadcast(lexicon)),
                                       f"{kept}, classes binary, others array<long>, times array<int>"), "encoded-texts")
    model = _train(encoded, lexicon.shares, states, rounds)
    room = lexicon.tokens + ADDED * (lexicon.words + 1)
    # None of these words is common, so no key of this join is.
    others = (encoded.select("row", F.explode(F.arrays_zip("others", "times")).alias("o"))
              .select("row", F.col("o.others").alias("word"), F.col("o.times").alias("times"))
              .join(counts.select("word", "count"), "word", "left")
              .groupBy("row").agg(F.sum(F.col("times") * F.log10((F.coalesce("count", F.lit(0)) + ADDED) / room)).alias("rest"),
                                  F.sum(F.when(F.col("count").isNotNull(), F.col("times"))).alias("n_rest")))
    base = F.col("common_score") + F.coalesce("rest", F.lit(0.0))
    return (encoded.select("row", "id", "learned", "n_tokens", "n_common", "common_score", "classes")
            .mapInArrow(_score(context.broadcast(model)), f"{kept}, factor double").join(others, "row", "left")
            .select(F.col("id").alias(id_col), "learned", "n_tokens",
                    (F.col("n_common") + F.coalesce("n_rest", F.lit(0))).alias("n_known"),
                    F.lit(lexicon.tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
                    (base + F.col("factor")).alias("score")))


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-likelihood of every stored document; a tenth of them, by a hash of the id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    return (score_texts(read_table(spark, base_dir, "documents").select("doc_id", "text"), ~held_out)
            .select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
