"""Marked spans of a text: ``kind:start:end`` in code points, end exclusive."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from itertools import accumulate

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Check digit of payment-card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: list[Span]) -> str:
    return hashlib.sha256(joined(spans).encode()).hexdigest()


def apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """Those of ``spans`` that overlap none of ``others``."""
    by_start = sorted((start, end) for _, start, end in others)
    reach = [0, *accumulate((end for _, end in by_start), max)]
    # Of the others that begin before a span ends, the one that reaches furthest decides.
    return [span for span in spans if reach[bisect_left(by_start, (span[2],))] <= span[1]]
