"""64-bit hashes of all words of many texts, and of their shingles, by array arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_UNBASE = _U(pow(int(_BASE), -1, 1 << 64))
# A value for every byte, the same for upper and lower case of A-Z.
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
_VALUES[65:91] = _VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


class Words:
    """The words (runs without ASCII white space) of a few texts, as places in their bytes."""

    def __init__(self, texts: Sequence[str | None]):
        raw = [(t or "").encode() for t in texts]
        data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
        space = _SPACE[data]
        edge = np.flatnonzero(np.diff(space, prepend=True))
        self.starts, self.ends = edge[::2], edge[1::2]
        text_ends = np.cumsum([len(r) + 1 for r in raw]) if raw else np.zeros(0, np.int64)
        #: Words before the end of each text; text i has those from bounds[i] to bounds[i + 1].
        self.bounds = np.concatenate([[0], np.searchsorted(self.starts, text_ends)])
        self.data = data
        power = np.full(len(data), _BASE, _U)
        power[0] = 1
        self._sums = np.concatenate([np.zeros(1, _U), np.cumsum(_VALUES[data] * np.cumprod(power))])

    def hashes(self, length: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``length`` bytes."""
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._unpower()) + _U(length or 0)

    def _unpower(self) -> np.ndarray:
        if not hasattr(self, "_down"):
            power = np.full(len(self.data), _UNBASE, _U)
            power[0] = 1
            self._down = np.cumprod(power)[self.starts]
        return self._down


def shingle_sets(texts: Sequence[str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of all runs of ``width`` words of each text. Fewer words make
    one shingle, no words none."""
    words = Words(texts)
    h = words.hashes()
    factors = mix(np.arange(1, width + 1, dtype=_U)) | _U(1)
    joined = np.zeros(max(0, len(h) - width + 1), _U)
    for i, factor in enumerate(factors):
        joined += h[i : i + len(joined)] * factor
    joined = mix(joined)
    sets = []
    for a, b in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(joined[a : b - width + 1]))
        elif b > a:
            sets.append(mix(np.array([(h[a:b] * factors[: b - a]).sum() + _U(b - a)], _U)))
        else:
            sets.append(np.zeros(0, _U))
    return sets
