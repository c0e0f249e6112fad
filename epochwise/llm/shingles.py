"""Word shingles of whole texts as sorted 64-bit hashes, a batch at a time."""

from __future__ import annotations

import numpy as np

from epochwise.llm.words import batch_words

# Odd multipliers that mix the hashes of the words in a shingle.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def shingle_sets(texts, size: int) -> list[np.ndarray]:
    """Distinct shingles of ``size`` words of each text (Arrow strings).

    Words are runs without ASCII white space, in ASCII lower case.  A shorter text is one
    shingle of all its words; a text without words has none.
    """
    from xxhash import xxh64_intdigest
    distinct, codes, bounds = batch_words(texts)
    hashes = np.fromiter(map(xxh64_intdigest, distinct), np.uint64, len(distinct))
    each = hashes[codes]
    n = len(each) - size + 1
    joined = np.zeros(max(n, 0), np.uint64)
    for i in range(size if n > 0 else 0):
        joined = (joined ^ each[i:i + n]) * MIX[i % len(MIX)]
        joined ^= joined >> np.uint64(29)
    out = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size:
            out.append(np.unique(joined[start:end - size + 1]))
        else:
            out.append(np.array([xxh64_intdigest(each[start:end].tobytes())] if end > start else [], np.uint64))
    return out
