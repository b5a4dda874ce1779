"""Hashes of word windows, computed for many texts at once.

A polynomial hash over the bytes of a line gives the hash of any span from
two prefix sums, so all windows of a length cost a few numpy operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from clipstats.llm.batches import utf8

# Words hashed at once; longer texts are cut into overlapping runs.
RUN_WORDS = 200_000
NONE = np.uint64(2**64 - 1)

_rng = np.random.default_rng(20_240_229)
_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers = {}


def _power(base: int, size: int) -> np.ndarray:
    """The powers 0 to ``size - 1`` of ``base`` modulo 2**64."""
    if len(_powers.get(base, ())) < size:
        factors = np.full(max(size, 1 << 21), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:size]


@dataclass
class Run:
    """Consecutive words of one or more texts.

    ``row`` is each word's text, ``place`` its number in that text, and
    ``left`` the words of the text from it to the end of the run.
    """

    row: np.ndarray
    place: np.ndarray
    left: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    prefix: np.ndarray

    def hashes(self, length: int) -> np.ndarray:
        """The hash of the window that starts at each word; NONE where the text ends before."""
        out = np.full(len(self.row), NONE)
        at = np.flatnonzero(self.left >= length)
        if len(at):
            start, end = self.starts[at], self.ends[at + length - 1]
            inverse = _power(pow(_BASE, -1, 2**64), len(self.prefix))
            value = (self.prefix[end] - self.prefix[start]) * inverse[start]
            for shift in (32, 29):
                value = (value ^ (value >> np.uint64(shift))) * _MIX
            out[at] = np.minimum(value ^ (value >> np.uint64(32)), NONE - np.uint64(1))
        return out


def _run(parts: list[tuple[int, int, list[bytes]]]) -> Run:
    words = [w for _, _, own in parts for w in own]
    sizes = np.array([len(own) for _, _, own in parts])
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = np.arange(len(words)) - first
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    line = np.frombuffer(b" ".join(words), np.uint8)
    prefix = np.zeros(len(line) + 1, np.uint64)
    np.cumsum(_VALUES[line] * _power(_BASE, len(line)), out=prefix[1:])
    return Run(
        row=np.repeat([row for row, _, _ in parts], sizes),
        place=inside + np.repeat([offset for _, offset, _ in parts], sizes),
        left=np.repeat(sizes, sizes) - inside,
        starts=np.concatenate(([0], ends[:-1] + 1)), ends=ends, prefix=prefix,
    )


def runs(texts: list[str | None], longest: int) -> Iterator[Run]:
    """The words of ``texts`` in runs; every window of up to ``longest`` words lies whole in one run."""
    parts, held = [], 0
    for row, text in enumerate(texts):
        words = utf8(text).split()
        for offset in range(0, len(words), RUN_WORDS):
            own = words[offset:offset + RUN_WORDS + longest - 1]
            parts.append((row, offset, own))
            held += len(own)
            if held >= RUN_WORDS:
                yield _run(parts)
                parts, held = [], 0
    if parts:
        yield _run(parts)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and the ``width - 1`` values after it (fewer at the end)."""
    out, reach = values.copy(), 1
    while reach < width:
        step = min(reach, width - reach)
        if step < len(out):
            np.minimum(out[:-step], out[step:].copy(), out=out[:-step])
        reach += step
    return out
