"""String expressions: white-space stripping and tokenising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens: maximal runs of Unicode letters and digits, or one character that is
# neither letter, digit nor white space.
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\p{Z}\s\x{0B}\x{85}]"

# White space: ASCII controls tab to carriage return, space, NEL and every
# Unicode separator (Zs, Zl, Zp).
WS_CLASS = r"[\t\n\x{0B}\f\r \x{85}\p{Z}]"
_EDGE_WS = f"^{WS_CLASS}+|{WS_CLASS}+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, _EDGE_WS, "")


def tokenize(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Lower-case (Unicode) and split into word and punctuation tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)
