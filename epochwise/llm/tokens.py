"""Byte-level BPE token ids of whole texts, a batch at a time.

The pre-tokenizer always starts a new piece at a line break and at a space before a
word.  So the ids of a text are those of its words in order, and a batch needs each
distinct word encoded once.  Texts with runs of white space, whose pieces can span
those places, are encoded whole, and so are texts with a NUL, which marks the cuts, or
with the end-of-text mark, which is one token and parts what stands around it.
"""

from __future__ import annotations

import base64
import os

import numpy as np

END_OF_TEXT = "<|endoftext|>"  # its id follows those of all ordinary tokens
# Split pattern of the byte_bpe_50k vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def split_words(texts):
    """Cut each text before every space and around every line break (Arrow arrays)."""
    import pyarrow.compute as pc
    marked = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n\0")
    return pc.split_pattern(marked, "\0")


class BatchEncoder:
    """Encodes Arrow string arrays to 32-bit ids."""

    def __init__(self, ranks_file: str):
        import tiktoken
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks,
                                      special_tokens={END_OF_TEXT: len(ranks)})
        self._break = ranks[b"\n"]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._bpe.encode(text, allowed_special="all"), dtype="<u4")

    def encode_batch(self, texts) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        import pyarrow.compute as pc
        texts = pc.fill_null(texts, "")
        words = split_words(texts)
        coded = words.flatten().dictionary_encode()
        distinct, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()

        # A word with white space other than its leading space may belong to a longer piece.
        plain = np.fromiter((w.removeprefix(" ").strip() == w.removeprefix(" ") != "" and END_OF_TEXT not in w
                             for w in distinct), bool, len(distinct))
        ids = self.encode("".join(w + "\n" for w, ok in zip(distinct, plain) if ok) + ".")
        ends = np.flatnonzero(ids == self._break)
        starts, lengths = np.zeros((2, len(distinct)), np.int64)
        starts[plain] = np.concatenate([[0], ends + 1])[:plain.sum()]
        lengths[plain] = ends[:plain.sum()] - starts[plain]
        if "\n" in distinct:
            at = distinct.index("\n")
            starts[at], lengths[at], plain[at] = len(ids), 1, True
            ids = np.append(ids, self._break)

        taken = lengths[codes]
        before = np.concatenate([[0], np.cumsum(taken)])
        out = ids[np.repeat(starts[codes] - before[:-1], taken) + np.arange(before[-1])].astype("<u4")
        odd = np.concatenate([[0], np.cumsum(~plain[codes])])
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        cut = pc.match_substring(texts, "\0").to_pylist()  # where \\0 belongs to the text, it is no mark
        return [out[before[a]:before[b]] if odd[a] == odd[b] and not cut[i] else self.encode(texts[i].as_py())
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()))]
