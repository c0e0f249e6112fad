"""Words of whole texts, a batch at a time."""

from __future__ import annotations

import numpy as np


def batch_words(texts) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of Arrow strings, each text's words by their number there, and bounds.

    Words are runs without ASCII white space, in ASCII lower case.  The words of text i
    are ``codes[bounds[i]:bounds[i + 1]]``; a null text has none.
    """
    import pyarrow.compute as pc
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.flatten().dictionary_encode()
    distinct, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    real = np.fromiter(map(bool, distinct), bool, len(distinct))[codes]
    bounds = np.concatenate([[0], np.cumsum(real)])[words.offsets.to_numpy() - words.offsets[0].as_py()]
    return distinct, codes[real], bounds
