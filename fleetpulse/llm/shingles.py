"""Hashed word shingles of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SIZE = 5
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLACE = _RANDOM.integers(1, 1 << 63, SIZE, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
#: Bytes of text that are hashed together; the numbers made on the way take many times as much.
BLOCK = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Distinct 64-bit hashes, sorted, of every text's five-word shingles.

    A text of fewer words has its whole word sequence as one shingle; without words it has none.
    """

    def __init__(self) -> None:
        self.powers = self.inverse = np.ones(0, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            up, down = np.full(n, _STEP, np.uint64), np.full(n, pow(_STEP, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            self.powers, self.inverse = np.cumprod(up), np.cumprod(down)

    def _words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where words start, and a hash of each."""
        self._grow(len(data) + 1)
        inside = np.concatenate([[False], ~_SPACE[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * self.powers[: len(data)])])
        return start, mix((total[end] - total[start]) * self.inverse[start])

    def _block(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        start, words = self._words(np.frombuffer(b"\n".join(texts), np.uint8))
        bounds = np.searchsorted(start, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        n = len(words) - SIZE + 1
        runs = mix(sum(words[k : k + n] * _PLACE[k] for k in range(SIZE))) if n > 0 else words[:0]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= SIZE:
                yield np.unique(runs[a : b - SIZE + 1])
            else:
                yield mix((words[a:b] * _PLACE[: b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else words[:0]

    def __call__(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        block, size = [], 0
        for text in texts:
            block.append((text or "").encode("utf-8", "replace"))
            size += len(block[-1]) + 1
            if size >= BLOCK:
                yield from self._block(block)
                block, size = [], 0
        if block:
            yield from self._block(block)
