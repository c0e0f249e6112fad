"""Text snippets for reference SQL kept beside the queries (DuckDB dialect)."""

from __future__ import annotations


def duck_u(tag: str, *keys: str) -> str:
    """DuckDB form of the keyed uniform ``u(tag, k1, ...)``; keys are SQL expressions."""
    parts = " || ':' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    text = f"'42:{tag}'" + (f" || ':' || {parts}" if keys else "")
    return (f"((('0x' || substr(md5({text}), 1, 13))::BIGINT + 0.5) "
            f"/ 4503599627370496.0)")
