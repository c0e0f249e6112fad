"""Token ids, token counts and packing against the public tokenizers and brute force."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models

from epochwise.llm.packing import complete_bins, pack_documents
from epochwise.llm.token_counts import SPACE, UnigramCounter, count_tokens, unigram_scores
from epochwise.llm.tokens import BatchEncoder, default_ranks_file

PARTS = ["the", " and", "\n", "  ", ".", " b", "!", "\t", "\u3000", "é", "12", "'s", "\x1c", "<|endoftext|>", "日本", "\0"]


def texts(n: int) -> list[str]:
    draw = random.Random(4)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 20))) for _ in range(n)]


def byte_bpe() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_tokenizer():
    sample, whole = texts(2000), byte_bpe()
    for at in range(0, len(sample), 50):
        part = sample[at:at + 50]
        for text, ids in zip(part, BatchEncoder(default_ranks_file()).encode_batch(pa.array(part)) if at < 200 else ()):
            assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids


def test_unigram_counts_equal_the_tokenizer(docs_of):
    sample = texts(300)
    vocabulary = unigram_scores(docs_of([*sample, None]))
    pieces = [("<unk>", 0.0), *vocabulary.items(), *((f"<0x{b:02X}>", 0.0) for b in range(256))]
    whole, counter = Tokenizer(models.Unigram(pieces, 0, True)), UnigramCounter(vocabulary)
    want = [len(whole.encode((" " + t).replace(" ", SPACE)).ids) if t else 0 for t in sample]
    assert [counter.count(" " + t)[0] if t else 0 for t in sample] == want
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs_of([*sample, None])).collect()}
    assert [got[i] for i in range(len(sample) + 1)] == [*want, 0]


def test_common_words_are_single_tokens(docs_of):
    text = "The government announced new measures yesterday."
    got = count_tokens(docs_of([text, f"{text}\n{text}", f"{text}  {text}"])).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == {0: 7, 1: 15, 2: 15}


def test_bins_hold_every_piece_and_reach_the_optimum():
    draw = random.Random(5)
    for _ in range(30):
        # Cut full bins into pieces, so the fewest bins are known.
        counts, bins = {}, draw.randint(1, 6)
        for _ in range(bins):
            cuts = sorted(draw.sample(range(1, 20), draw.randint(0, 3)))
            for a, b in zip([0, *cuts], [*cuts, 20]):
                counts[b - a] = counts.get(b - a, 0) + 1
        packing = complete_bins(counts, 20)
        placed = {n: sum(times * filled.count(n) for filled, times in packing) for n in counts}
        assert placed == counts and all(sum(filled) <= 20 for filled, _ in packing)
        assert sum(times for _, times in packing) == bins


def test_packed_pieces_are_gapless_and_complete(docs_of):
    sample = [None, "", *texts(60), "the and " * 300]
    whole = byte_bpe()
    rows = pack_documents(docs_of(sample), capacity=64, with_ids=True).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0) and r["ids_crc32"] == zlib.crc32(r["ids"])
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64
    for i, text in enumerate(sample):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == [
            *whole.encode(text or "", add_special_tokens=False).ids, 0]
    assert pack_documents(docs_of(["a"]).limit(0)).count() == 0
