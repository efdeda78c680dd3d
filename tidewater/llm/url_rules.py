"""Judge URLs by many host-and-path rules at once with a bit-parallel automaton.

Every rule becomes two globs over the canonical URL (lower-case host, then
path): the host itself and any subdomain.  In a glob ``*`` stands for any
characters but ``/`` and ``**`` for any characters at all.  All globs are packed
side by side into 64-bit words, one bit for each position in a glob, and every
byte of a URL moves all bits of all globs by a shift and two masks (Shift-And).
A block of URLs is simulated together, byte by byte; a URL leaves the block as
soon as no further byte can change its result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path


class GlobAutomaton:
    """Globs packed into Shift-And masks."""

    def __init__(self, globs: Sequence[str]) -> None:
        parsed = [re.findall(rb"\*\*|\*|[^*]", g.encode(), re.DOTALL) for g in globs]
        bits = sum(1 + sum(not t.startswith(b"*") for t in tokens) for tokens in parsed)
        self.words = bits // 64 + 1
        #: Bits that a byte may enter from the bit before, and bits that it leaves set.
        self.enter = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.begin = np.zeros(self.words, np.uint64)
        self.accept: list[tuple[int, np.uint64]] = []
        at = 0
        for tokens in parsed:
            self.begin[at // 64] |= self._bit(at)
            for token in tokens:
                if token == b"*":
                    self.stay[np.arange(256) != ord("/"), at // 64] |= self._bit(at)
                elif token == b"**":
                    self.stay[:, at // 64] |= self._bit(at)
                else:
                    at += 1
                    self.enter[token[0], at // 64] |= self._bit(at)
            self.accept.append((at // 64, self._bit(at)))
            at += 1
        #: Bits that no byte clears.
        self.fixed = np.bitwise_and.reduce(self.stay, axis=0)

    @staticmethod
    def _bit(at: int) -> np.uint64:
        return np.uint64(1 << (at % 64))

    def run(self, texts: Sequence[bytes]) -> np.ndarray:
        """The state of every text after its last byte."""
        length = np.array([len(t) for t in texts], np.int64)
        first = np.concatenate(([0], np.cumsum(length)))
        data = np.frombuffer(b"".join(texts), np.uint8)
        state = np.tile(self.begin, (len(texts), 1))
        live, step = np.flatnonzero(length), 0
        while len(live):
            now, byte = state[live], data[first[live] + step]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            now = (moved & self.enter[byte]) | (now & self.stay[byte])
            state[live] = now
            step += 1
            live = live[(length[live] > step) & (now & ~self.fixed).any(axis=1)]
        return state

    def matches(self, state: np.ndarray, glob: int) -> np.ndarray:
        word, bit = self.accept[glob]
        return (state[:, word] & bit) != 0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", default_allow: bool = True) -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` and the ``verdict``.

    ``rule`` is null where none fits; such URLs, null and malformed ones included,
    get the default verdict.  Of equally long rules the first given wins.  Columns
    of ``pages`` that bear one of the four names are replaced.  Every row is judged
    on its own, so repeated rows stay repeated and an empty table stays empty.
    """
    order = sorted(range(len(rules)), key=lambda i: (len(rules[i].text), -i))
    automaton = GlobAutomaton([g for i in order for g in (f"{rules[i].text}**", f"*.{rules[i].text}**")])

    @F.pandas_udf("int")
    def longest(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            best = np.full(len(texts), -1, np.int32)
            if len(texts):
                state = automaton.run([t.encode() for t in texts])
                for k, rule in enumerate(order):
                    best[automaton.matches(state, 2 * k) | automaton.matches(state, 2 * k + 1)] = rule
            yield pd.Series(best)

    host, path = host_and_path(F.col(url))
    names = F.array(*[F.lit(r.text) for r in rules]).cast("array<string>")
    verdicts = F.array(*[F.lit(_verdict(r.allow)) for r in rules]).cast("array<string>")
    judged = pages.withColumns({"host": host, "path": path}).withColumn("rule", longest(F.concat("host", "path")))
    return judged.withColumns({
        "rule": F.get(names, F.when(F.col("rule") >= 0, F.col("rule"))),
        "verdict": F.coalesce(F.get(verdicts, F.when(F.col("rule") >= 0, F.col("rule"))), F.lit(_verdict(default_allow)))})


def _verdict(allow: bool) -> str:
    return "allow" if allow else "block"
