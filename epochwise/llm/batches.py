"""Arrow batches in pieces that bound the memory of work on them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

ROWS = 2_000
BYTES = 8 << 20


def slices(batches, column: str | None = None, rows: int = ROWS, most_bytes: int = BYTES) -> Iterator:
    """The rows of all batches in order, at most ``rows`` at a time.

    With a string or binary ``column``, a piece also ends before its values exceed
    ``most_bytes``; a longer value is a piece of its own.
    """
    import pyarrow.compute as pc
    for batch in batches:
        first = 0
        sizes = np.zeros(batch.num_rows) if column is None else np.asarray(
            pc.fill_null(pc.binary_length(batch[column]), 0), dtype=float)
        ends = np.cumsum(sizes)
        while first < batch.num_rows:
            fits = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + most_bytes, "right"))
            last = min(first + rows, max(fits, first + 1))
            yield batch.slice(first, last - first)
            first = last
