"""An adaptive context-mixing range coder for blocks of token ids.

A block is cut into equally long lanes that are coded side by side, one id of every lane at a
step, so each step is a handful of array operations. All lanes share one model, which starts
empty for every block and learns from each step after it is coded:

* order 2: the id that last followed the two ids before this one,
* order 1: the id that last followed the id before this one,
* order 0: how often each id has occurred.

The three are mixed by weights that depend on how often the order-2 and order-1 predictions
have just been right in their contexts, and that adapt to the outcomes seen. An id is coded
as "the order-2 prediction", "the order-1 prediction" or by its order-0 frequency.
"""

from __future__ import annotations

import zlib

import numpy as np

LANE_IDS = 1024  # ids of a lane at least, while a block has that many
MAX_LANES = 4096
SLOTS = 18  # the order-2 table has 2**SLOTS entries
MIX_BITS = 12
FREQUENCY_BITS = 20
RELEARN = 64  # steps between two refreshes of the order-0 frequencies, once they are settled

_U = np.uint64
_LOW = _U((1 << 48) - 1)
_SMALL = _U(1 << 32)
_16 = _U(16)


class _Model:
    """What both directions know before a step."""

    def __init__(self, lanes: int, vocabulary: int):
        self.vocabulary = vocabulary
        self.last = np.full(lanes, vocabulary, np.int64)
        self.before = np.full(lanes, vocabulary, np.int64)
        # For each context, four times the id that last followed plus how often it was right (to 3).
        self.next2 = np.full(1 << SLOTS, vocabulary * 4, np.int32)
        self.next1 = np.full(vocabulary + 1, vocabulary * 4, np.int32)
        # Outcomes per pair of confidences: order 2 right, order 1 right, neither.
        self.outcomes = np.tile(np.array([1.0, 1.0, 2.0]), (32, 1))
        self.counts = np.zeros(vocabulary, np.int64)
        self.steps = 0
        self.seen: list[np.ndarray] = []
        self._mix()
        self._frequencies()

    def _mix(self) -> None:
        share = np.cumsum(self.outcomes, axis=1)
        share = share[:, :2] / share[:, 2:]
        room = (1 << MIX_BITS) - 3
        self.edges = np.zeros((32, 4), _U)
        self.edges[:, 1:3] = (share * room).astype(np.int64) + [1, 2]
        self.edges[:, 3] = 1 << MIX_BITS
        self.edges = self.edges.reshape(-1)
        self.shares = np.diff(self.edges, append=self.edges[-1:])

    def _frequencies(self) -> None:
        if self.seen:
            self.counts += np.bincount(np.concatenate(self.seen), minlength=self.vocabulary)
            self.seen = []
        total = max(1, int(self.counts.sum()))
        room = (1 << FREQUENCY_BITS) - self.vocabulary
        below = np.concatenate([[0], np.cumsum(self.counts)])
        self.cumulated = (below * room // total + np.arange(self.vocabulary + 1)).astype(_U)
        self.cumulated[-1] = 1 << FREQUENCY_BITS
        self.owner: np.ndarray | None = None

    def id_at(self, slot: np.ndarray) -> np.ndarray:
        """The ids whose order-0 ranges hold the given slots."""
        if self.owner is None:
            widths = np.diff(self.cumulated.astype(np.int64))
            self.owner = np.repeat(np.arange(self.vocabulary, dtype=np.int32), widths)
        return self.owner[slot.astype(np.int64)]

    def context(self, n: int) -> None:
        """Look up the predictions for the first ``n`` lanes."""
        self.slot = (self.before[:n] * 40503 + self.last[:n] * 2654435761 >> 5) & ((1 << SLOTS) - 1)
        next2, next1 = self.next2[self.slot], self.next1[self.last[:n]]
        self.guess2, self.sure2 = next2 >> 2, next2 & 3
        self.guess1, self.sure1 = next1 >> 2, next1 & 3
        self.mixed = self.sure2 * 4 + self.sure1 + 16 * (self.guess1 == self.guess2)

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        n, last = len(ids), self.last[: len(ids)]
        self.next2[self.slot] = ids * 4 + np.minimum(self.sure2 + 1, 3) * (self.guess2 == ids)
        self.next1[last] = ids * 4 + np.minimum(self.sure1 + 1, 3) * (self.guess1 == ids)
        self.outcomes += np.bincount(self.mixed * 3 + outcome, minlength=96).reshape(32, 3)
        self.before[:n] = last
        self.last[:n] = ids
        self.seen.append(ids)
        self.steps += 1
        if self.steps % RELEARN == 0 or self.steps & (self.steps - 1) == 0:
            self._mix()
            self._frequencies()


def _lanes(n: int) -> tuple[int, int]:
    """Steps of a block of ``n`` ids, and its lanes; only the last lane may be shorter."""
    steps = -(-n // max(1, min(MAX_LANES, n // LANE_IDS)))
    return steps, -(-n // steps)


def encode(ids: np.ndarray) -> bytes:
    """Code one block. The result also holds the number of ids, their bound and a checksum."""
    ids = np.ascontiguousarray(ids, np.uint32)
    n = len(ids)
    head = np.array([n, int(ids.max()) + 1 if n else 1, zlib.crc32(ids.astype("<u4").tobytes())], "<u4")
    if not n:
        return head.tobytes()
    steps, lanes = _lanes(n)
    table = np.zeros(steps * lanes, np.int32)
    table[:n] = ids
    by_step = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = _Model(lanes, int(head[1]))
    low, width = np.zeros(lanes, _U), np.full(lanes, 1 << 48, _U)
    # Lanes advance at much the same speed, so their latest digits lie side by side in memory.
    digits = np.zeros((steps * 3 + 4, lanes), np.uint32).T
    at = np.zeros(lanes, np.int64)

    def settle() -> None:
        """Carry over, then write 16 bits of every lane whose range has become small."""
        over = np.flatnonzero(low > _LOW)
        if len(over):
            digits[over, at[over] - 1] += 1
            low[over] &= _LOW
        who = np.flatnonzero(width < _SMALL)
        while len(who):
            x = low[who]
            digits[who, at[who]] = x >> _U(32)
            at[who] += 1
            low[who] = (x << _16) & _LOW
            width[who] <<= _16
            who = who[width[who] < _SMALL]

    short = n - (lanes - 1) * steps
    for step in range(steps):
        busy = lanes if step < short else lanes - 1
        x = by_step[step, :busy]
        model.context(busy)
        outcome = np.where(model.guess2 == x, 0, np.where(model.guess1 == x, 1, 2))
        edge = model.mixed * 4 + outcome
        below = model.edges[edge]
        part = width[:busy] >> _U(MIX_BITS)
        low[:busy] += part * below
        width[:busy] = part * model.shares[edge]
        # A range of 32 bits at least has room for both choices of a step.
        rest = np.flatnonzero(outcome == 2)
        if len(rest):
            y = x[rest]
            below = model.cumulated[y]
            part = width[rest] >> _U(FREQUENCY_BITS)
            low[rest] += part * below
            width[rest] = part * (model.cumulated[y + 1] - below)
        settle()
        model.learn(x, outcome)
    # Two more digits name a value inside the last range, whatever is read after them.
    low += _U(0xFFFF)
    over = np.flatnonzero(low > _LOW)
    digits[over, at[over] - 1] += 1
    low &= _LOW
    everyone = np.arange(lanes)
    digits[everyone, at] = low >> _U(32)
    digits[everyone, at + 1] = (low >> _16) & _U(0xFFFF)
    at += 2
    digits = np.ascontiguousarray(digits[:, : at.max()])
    while (digits > 0xFFFF).any():
        carry = digits >> 16
        digits &= 0xFFFF
        digits[:, :-1] += carry[:, 1:]
    used = np.arange(digits.shape[1]) < at[:, None]
    return head.tobytes() + at.astype("<u4").tobytes() + digits[used].astype("<u2").tobytes()


def decode(block: bytes) -> np.ndarray:
    """The ids of one block; a damaged block raises ``ValueError``."""
    n, vocabulary, checksum = (int(x) for x in np.frombuffer(block, "<u4", 3))
    if not n:
        return np.empty(0, np.uint32)
    steps, lanes = _lanes(n)
    lengths = np.frombuffer(block, "<u4", lanes, 12).astype(np.int64)
    digits = np.frombuffer(block, "<u2", -1, 12 + 4 * lanes)
    digits = np.concatenate([digits, np.zeros(8, digits.dtype)])
    at = np.cumsum(lengths) - lengths
    if int(lengths.sum()) + 8 != len(digits):
        raise ValueError("a block of token ids is cut short")
    code = digits[at].astype(_U) << _U(32) | digits[at + 1].astype(_U) << _16 | digits[at + 2]
    at += 3
    width = np.full(lanes, 1 << 48, _U)
    model = _Model(lanes, vocabulary)
    by_step = np.zeros((steps, lanes), np.uint32)

    def settle() -> None:
        who = np.flatnonzero(width < _SMALL)
        while len(who):
            code[who] = code[who] << _16 | digits[np.minimum(at[who], len(digits) - 1)]
            at[who] += 1
            width[who] <<= _16
            who = who[width[who] < _SMALL]

    short = n - (lanes - 1) * steps
    for step in range(steps):
        busy = lanes if step < short else lanes - 1
        model.context(busy)
        first = model.mixed * 4
        part, value = width[:busy] >> _U(MIX_BITS), code[:busy]
        outcome = (value >= part * model.edges[first + 1]).astype(np.int64) + (value >= part * model.edges[first + 2])
        edge = first + outcome
        below = model.edges[edge]
        code[:busy] -= part * below
        width[:busy] = part * model.shares[edge]
        x = np.where(outcome == 0, model.guess2, model.guess1)
        rest = np.flatnonzero(outcome == 2)
        if len(rest):
            part = width[rest] >> _U(FREQUENCY_BITS)
            y = model.id_at(np.minimum(code[rest] // part, _U((1 << FREQUENCY_BITS) - 1)))
            below = model.cumulated[y]
            code[rest] -= part * below
            width[rest] = part * (model.cumulated[y + 1] - below)
            x[rest] = y
        settle()
        if len(x) and int(x.max()) >= vocabulary:
            raise ValueError("a block of token ids is damaged")
        by_step[step, :busy] = x
        model.learn(x, outcome)
    ids = by_step.T.reshape(-1)[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("a block of token ids fails its checksum")
    return ids
