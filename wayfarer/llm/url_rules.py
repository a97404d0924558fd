"""Block and allow rules for URLs, matched by a bit-parallel wildcard automaton.

Every rule becomes two globs over the canonical URL (lower-case host, then path): one for the host
itself and one for its subdomains. All globs share one Shift-And automaton. Each literal character is a
bit of a multiword state; reading a character shifts the state and keeps the bits that it matches, and a
star keeps its bit as long as its characters last. A batch of URLs is read side by side, one character
at a time, so the cost does not depend on the number of rules beyond the state's words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.words import text_bytes

#: URLs that are read side by side.
LANES = 4096


@dataclass(frozen=True)
class Rule:
    """``verdict`` ("allow" or "block") for a host, its subdomains, and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class Automaton:
    """All rules' globs in one state of 64-bit words."""

    def __init__(self, rules: list[Rule]):
        globs = [(i, star, (r.host.lower() + r.path).encode()) for i, r in enumerate(rules) for star in (False, True)]
        # "*.host/path": the star's own bit stays set over the characters of a host.
        bits = sum(len(text) + 2 * star for _, star, text in globs)
        self.words = max(1, -(-bits // 64))
        self.match = np.zeros((256, self.words), np.uint64)
        self.stay, self.ends = np.zeros((256, self.words), np.uint64), []
        # Bits that no shift may enter (each glob's first), and bits that the first character may enter.
        self.first, self.begin = np.zeros(self.words, np.uint64), np.zeros(self.words, np.uint64)
        at = 0
        for rule, star, text in globs:
            self._set(self.first, at)
            self._set(self.begin, at)
            if star:
                self._set(self.begin, at + 1)  # a star may stand for nothing
                for c in range(256):
                    if c != ord("/"):
                        self._set(self.stay[c], at)
                        self._set(self.match[c], at)
                at += 1
                text = b"." + text
            for c in text:
                self._set(self.match[c], at)
                at += 1
            self.ends.append((rule, at - 1))

    @staticmethod
    def _set(words: np.ndarray, bit: int) -> None:
        words[bit // 64] |= np.uint64(1 << bit % 64)

    def matches(self, data: np.ndarray, offsets: np.ndarray, rules: int) -> np.ndarray:
        """(URLs, rules): whether a rule's glob matches a prefix of the URL."""
        out = np.zeros((len(offsets) - 1, rules), bool)
        for low in range(0, len(out), LANES):
            self._run(data, offsets[low:low + LANES + 1], out[low:low + LANES])
        return out

    def _run(self, data: np.ndarray, offsets: np.ndarray, out: np.ndarray) -> None:
        lanes = np.argsort(-np.diff(offsets), kind="stable")  # the longest first, so that lanes end from the back
        starts, lengths = offsets[lanes], np.diff(offsets)[lanes]
        state = np.zeros((len(lanes), self.words), np.uint64)
        accepted = state.copy()
        for i in range(int(lengths[0]) if len(lengths) else 0):
            live = int(np.searchsorted(-lengths, -i, "left"))
            read, now = data[starts[:live] + i], state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            moved &= ~self.first
            if i == 0:
                moved |= self.begin
            state[:live] = (moved & self.match[read]) | (now & self.stay[read])
            accepted[:live] |= state[:live]
        for rule, bit in self.ends:
            out[lanes, rule] |= (accepted[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)).astype(bool)


def _judge(rules: list[Rule], default: str):
    order = sorted(rules, key=lambda r: len(r.name))  # longer rules overwrite shorter ones

    def run(batches):
        automaton = Automaton(order)
        for batch in batches:
            data, offsets = text_bytes(batch.column(batch.num_columns - 1))
            fits = automaton.matches(data, offsets, len(order))
            best = np.where(fits.any(axis=1), len(order) - 1 - fits[:, ::-1].argmax(axis=1), -1) if order else np.full(len(fits), -1)
            names = pa.array([None if b < 0 else order[b].name for b in best], pa.string())
            verdicts = pa.array([default if b < 0 else order[b].verdict for b in best], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], names, verdicts], names=[*batch.schema.names[:-1], "rule", "verdict"])
    return run


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow", id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) of every row; the longest fitting rule decides, else ``default``.

    The host is what stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; the
    path runs on to ``?`` or ``#``. A null URL or one without ``://`` has an empty host and path and fits no
    rule. Rules of equal length: the later one decides. Repeated rows are judged each; other columns are not read.
    """
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    parts = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    kind = pages.schema[id_column].dataType.simpleString()
    return parts.select(id_column, "host", "path", F.concat("host", "path").alias("canonical")).mapInArrow(
        _judge(list(rules), default), f"`{id_column}` {kind}, host string, path string, rule string, verdict string")
