"""Packing documents into training windows of several lengths.

Every document is cut into full windows of the longest length; what remains is routed to the
tier of the shortest window that holds it. Longer tiers are packed first: their gaps are
filled with whole remainders from shorter tiers, largest first, and the last gap with a cut
piece, so windows close full. Each partition packs its own documents as they stream in, with
at most one batch in memory and no shuffle; what is left at its end closes in windows of
falling powers of two, which need no padding either.

Windows of one length are dealt in turn to ``groups`` step groups, so that every group gets
an equal share of each tier and hence of all tokens.

A null or empty text gives a document that holds only the separator id. Repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.encoding import library_encoder, release, slices, tokenizer_text

TIERS = (2048, 1024, 512, 256)

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, window int, step_group int"
)

# Windows a partition may number: sequence ids are the partition's number times this.
_NUMBERS = 1 << 36

Piece = tuple[int, int, int]  # document, first id, number of ids


def _fill(room: int, rest: list[tuple[int, int, int]]) -> list[Piece]:
    """Take pieces from ``rest`` (length, document, start; sorted) to fill ``room`` exactly:
    whole ones while they fit, then a cut of the shortest one."""
    taken: list[Piece] = []
    while room and rest:
        at = bisect.bisect_right(rest, (room, 1 << 62, 0)) - 1
        if at >= 0:
            length, doc, start = rest.pop(at)
        else:
            size, doc, start = rest.pop(0)
            length = room
            bisect.insort(rest, (size - room, doc, start + room))
        taken.append((doc, start, length))
        room -= length
    return taken


def arrange(lengths: list[int], last: bool, tiers: tuple[int, ...] = TIERS) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows for documents of the given lengths, and the pieces that fill none yet.

    With ``last``, those pieces too are put into windows, whose sizes are powers of two."""
    longest = tiers[0]
    windows: list[list[Piece]] = []
    rest: list[tuple[int, int, int]] = []
    for doc, n in enumerate(lengths):
        full = n - n % longest
        windows += [[(doc, start, longest)] for start in range(0, full, longest)]
        if n > full:
            rest.append((n - full, doc, full))
    rest.sort()
    total = sum(x[0] for x in rest)
    for tier, shorter in zip(tiers, [*tiers[1:], 0]):
        # A remainder longer than the next tier needs a window of this one.
        while rest and rest[-1][0] > shorter and total >= tier:
            length, doc, start = rest.pop()
            if length > tier:  # only when too little was left to fill a longer window
                bisect.insort(rest, (length - tier, doc, start + tier))
                length = tier
            windows.append([(doc, start, length), *_fill(tier - length, rest)])
            total -= tier
    if last:
        while total:
            size = 1 << (total.bit_length() - 1)
            windows.append(_fill(size, rest))
            total -= size
    return windows, [(doc, start, length) for length, doc, start in rest]


def pack(documents: DataFrame, tokenizer_path: str, separator: int, groups: int = 64) -> DataFrame:
    """One row per piece of a document (doc_id, text): where it starts in its document and in
    its window, its ids (little-endian unsigned 32-bit), the window's length and step group."""
    tokenizer = tokenizer_text(tokenizer_path)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = library_encoder(tokenizer)
        number = TaskContext.get().partitionId() * _NUMBERS
        # Each partition starts at another step group, as many small ones would all load the first.
        dealt = dict.fromkeys((1 << k for k in range(TIERS[0].bit_length())), TaskContext.get().partitionId())
        # Pieces carried over from the batch before: document id, its length, first id, ids.
        carried: list[tuple[int | None, int, int, np.ndarray]] = []

        def rows(items: list[tuple[int | None, int, int, np.ndarray]], last: bool) -> pd.DataFrame:
            nonlocal number, carried
            windows, left = arrange([len(x[3]) for x in items], last)
            out = []
            for window in windows:
                size = sum(length for _, _, length in window)
                offset = 0
                for item, start, length in window:
                    doc_id, n, first, ids = items[item]
                    piece = ids[start : start + length].astype("<u4").tobytes()
                    out.append((doc_id, first + start, length, piece, n, number, offset, size, dealt[size] % groups))
                    offset += length
                number += 1
                dealt[size] += 1
            carried = [(items[i][0], items[i][1], items[i][2] + a, items[i][3][a : a + n].copy()) for i, a, n in left]
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")])
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            return frame

        for batch in batches:
            keys = [None if pd.isna(k) else int(k) for k in batch["doc_id"]]
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                ids, n = encoder.encode(texts[a:b])
                each = np.split(np.insert(ids, np.cumsum(n), separator), np.cumsum(n + 1)[:-1])
                yield rows(carried + [(k, len(x), 0, x) for k, x in zip(keys[a:b], each)], False)
        if carried:
            yield rows(carried, True)
        encoder.forget()
        release()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(packed, PIECES)
