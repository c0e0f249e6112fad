"""URL filtering with a bit-parallel wildcard automaton.

All rules are glob patterns.  Their states are packed one after another into 64-bit
words, and every byte of a URL moves all patterns at once with a shift, an "and" and an
"or" (Shift-And).  A batch of URLs is simulated together, one row of words per URL.

In a pattern ``*`` stands for any run without ``/``, ``**`` for any run at all, and
``?`` for one byte other than ``/``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epochwise.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``host/path`` prefix that holds for the host and all its subdomains."""

    name: str
    verdict: str

    @property
    def pattern(self) -> str:
        return "*." + re.sub(r"([*?\\])", r"\\\1", self.name) + "**"


RULES = (Rule("com/", "allow"), Rule("example.com/en/", "block"), Rule("www.example.com/en/", "allow"),
         Rule("net/es/", "block"), Rule("net/fr/", "block"))

# Words in a host that mark gambling, advertising, adult and spam sites.
BLOCKED_HOSTS = ("*casino**", "*free-bets**", "*cheap-pills**", "*adult-**", "*spam-**", "*ads-track**")


class GlobSet:
    """Patterns compiled to masks; a pattern's first state means "nothing read yet"."""

    def __init__(self, patterns: list[str]):
        states: list[tuple[int | None, str]] = []  # (byte to enter by, run that may follow)
        starts, self._ends = [], []
        for pattern in patterns:
            starts.append(len(states))
            states.append((None, ""))
            for piece in re.findall(rb"\\.|\*\*|\*|[^*]", pattern.encode(), re.S):
                if piece in (b"*", b"**"):
                    byte, run = states[-1]
                    states[-1] = (byte, max(run, piece.decode(), key=len))
                else:
                    states.append((-1 if piece == b"?" else piece[-1], ""))
            self._ends.append(len(states) - 1)
        words = len(states) // 64 + 1
        self._enter, self._stay = np.zeros((2, 256, words), np.uint64)
        self._start = np.zeros(words, np.uint64)
        for at in starts:
            self._start[at // 64] |= np.uint64(1 << at % 64)
        not_slash = [b for b in range(256) if b != ord("/")]
        for at, (byte, run) in enumerate(states):
            bit = np.uint64(1 << at % 64)
            if byte is not None:
                self._enter[not_slash if byte < 0 else byte, at // 64] |= bit
            if run:
                self._stay[not_slash if run == "*" else slice(None), at // 64] |= bit

    def matches(self, urls: list[str]) -> np.ndarray:
        """Boolean table: which URL (row) matches which pattern (column) as a whole."""
        data = [u.encode() for u in urls]
        order = np.argsort([-len(d) for d in data], kind="stable")
        lengths = np.array([len(data[i]) for i in order])
        state = np.tile(self._start, (len(urls), 1))
        joined = np.frombuffer(b"".join(data[i] for i in order), np.uint8)
        begins = np.cumsum(lengths) - lengths
        for at in range(lengths[0] if len(lengths) else 0):
            live = np.searchsorted(-lengths, -at, side="left")  # rows are sorted by falling length
            now, byte = state[:live], joined[begins[:live] + at]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = shifted & self._enter[byte] | now & self._stay[byte]
        found = np.empty((len(urls), len(self._ends)), bool)
        for column, end in enumerate(self._ends):
            found[order, column] = state[:, end // 64] >> np.uint64(end % 64) & np.uint64(1)
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in ASCII lower case, and path; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise(F.lit(""))
    parts = r"^([^/?#]*)([^?#]*)"
    return (F.coalesce(F.translate(F.regexp_extract(rest, parts, 1), UPPER, LOWER), F.lit("")),
            F.coalesce(F.regexp_extract(rest, parts, 2), F.lit("")))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, blocked: tuple[str, ...] = BLOCKED_HOSTS,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict per row: id, host, path, rule, verdict.

    The longest rule that fits decides; without one, a URL is blocked if it matches a
    ``blocked`` pattern (read against ``.host/path``) and allowed otherwise.  Null and
    malformed URLs have empty parts, fit no rule and are allowed.  Repeated rows are
    judged alike; other columns are not read.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.name))
    patterns = [rule.pattern for rule in ranked] + list(blocked)

    def first_match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        globs = GlobSet(patterns)
        for urls in batches:
            found = globs.matches(urls.tolist())
            yield pd.Series(np.where(found.any(axis=1), found.argmax(axis=1), len(patterns)), dtype="int32")

    match = F.pandas_udf(first_match, "int")
    names = F.array(*[F.lit(rule.name) for rule in ranked], F.lit(None).cast("string"))
    verdicts = F.array(*[F.lit(rule.verdict) for rule in ranked], *[F.lit("block") for _ in blocked], F.lit("allow"))
    host, path = host_and_path(F.col(url_col))
    return (pages.select(id_col, host.alias("host"), path.alias("path"))
            .withColumn("match", match(F.concat(F.lit("."), "host", "path")))
            .select(id_col, "host", "path", F.get(names, F.least("match", F.lit(len(ranked)))).alias("rule"),
                    F.get(verdicts, F.col("match")).alias("verdict")))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every stored page by its URL."""
    return judge_urls(read_table(spark, base_dir, "pages"))
