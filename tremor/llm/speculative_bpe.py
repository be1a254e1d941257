"""Byte-pair encoding by speculation: guess tokens greedily, check the guesses, mend the rest.

Byte-pair encoding applies the merges of a vocabulary in order of rank, which is slow word by
word. Here the longest matching token is proposed at every place of a word. Such a proposal
is the true encoding exactly when no merge across any of its token borders would have come
first, and that can be tested for all adjacent pairs of all words together: going back
through the merges that made the two tokens, whichever was made later is taken apart, and at
each stage a merge of the two parts that touch must not have had its turn. Only words that
fail are encoded again by merging.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.encoding import ChunkEncoder

_NEVER = 1 << 40


class MergeTable:
    """The merges of a tokenizer file as arrays, and encoding with them."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer)
        library = Tokenizer.from_str(tokenizer)
        self._normalise = library.normalizer.normalize_str if library.normalizer else str
        self._pieces = library.pre_tokenizer.pre_tokenize_str if library.pre_tokenizer else lambda s: [(s, None)]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.suffix: str = spec["model"].get("end_of_word_suffix") or ""
        size = max([*self.vocabulary.values(), *self.special.values()]) + 1
        self.strings = [""] * size
        for text, i in [*self.vocabulary.items(), *self.special.items()]:
            self.strings[i] = text

        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        parts = [(self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]) for a, b in merges]
        self.rank = {(a, b): (r, made) for r, (a, b, made) in reversed(list(enumerate(parts)))}
        self._size = size
        self._left, self._right = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        self._made = np.full(size, -1, np.int64)  # the rank of the merge that makes a token
        ways = np.zeros(size, np.int64)
        for r, (a, b, made) in enumerate(parts):
            self._left[made], self._right[made], self._made[made] = a, b, r
            ways[made] += 1
        keys = np.array([a * size + b for a, b in self.rank], np.int64)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._ranks = np.array([r for r, _ in self.rank.values()], np.int64)[order]

        # Tokens that encoding can arrive at: single symbols, and merges whose own parts
        # meet without being merged otherwise first.
        merged = np.flatnonzero(ways)
        sound = ways[merged] == 1
        sound &= self._borders_hold(self._left[merged], self._right[merged], inner=True)
        usable = np.zeros(size, bool)
        usable[merged[sound]] = True
        tokens = {t: i for t, i in self.vocabulary.items() if ways[i] or len(t.removesuffix(self.suffix) or t) == 1}
        for i in merged[np.argsort(self._made[merged])]:
            usable[i] &= all(usable[p] or not ways[p] for p in (self._left[i], self._right[i]))
        self._tokens = {t: i for t, i in tokens.items() if usable[i] or not ways[i]}
        self._longest = max(map(len, self._tokens))

    def _borders_hold(self, left: np.ndarray, right: np.ndarray, inner: bool = False) -> np.ndarray:
        """Whether each pair of adjacent tokens stays apart. ``inner``: up to the moment when
        both exist, so that their own merge isn't counted."""
        a, b = left.copy(), right.copy()
        holds = np.ones(len(a), bool)
        left_until, right_until = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        open_ = np.arange(len(a))
        first = inner
        while len(open_):
            x, y = a[open_], b[open_]
            if not first:
                key = x * self._size + y
                at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
                rank = np.where(self._keys[at] == key, self._ranks[at], _NEVER)
                # Of equal merges the leftmost comes first, so one that takes the left token wins.
                crossed = (rank < left_until[open_]) & (rank <= right_until[open_]) & (rank < _NEVER)
                holds[open_[crossed]] = False
            first = False
            born_x, born_y = self._made[x], self._made[y]
            going = holds[open_] & (np.maximum(born_x, born_y) >= 0)
            # Equal ranks: both sides hold the same merge; the left one was made first.
            take_left = going & (born_x > born_y)
            take_right = going & ~take_left
            i, j = open_[take_left], open_[take_right]
            left_until[i], a[i] = born_x[take_left], self._right[x[take_left]]
            right_until[j], b[j] = born_y[take_right], self._left[y[take_right]]
            open_ = open_[going]
        return holds

    def _propose(self, piece: str) -> list[int] | None:
        """Greedy longest matches; None if some symbol is in no token."""
        tokens, longest, suffix = self._tokens, self._longest, self.suffix
        whole = tokens.get(piece + suffix)
        if whole is not None:
            return [whole]
        found, at, n = [], 0, len(piece)
        while at < n:
            for end in range(min(n, at + longest), at, -1):
                token = tokens.get(piece[at:end] + suffix if end == n else piece[at:end])
                if token is not None:
                    break
            else:
                return None
            found.append(token)
            at = end
        return found

    def merge(self, piece: str) -> list[int]:
        """Exact merging: always the merge of lowest rank, the leftmost of equal ones."""
        symbols = [*piece[:-1], piece[-1] + self.suffix] if piece else []
        ids = [i for s in symbols if (i := self.vocabulary.get(s)) is not None]
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else -1
            if j >= 0 and (known := self.rank.get((ids[i], ids[j]))):
                heapq.heappush(queue, (known[0], i, ids[i], ids[j], known[1]))

        for i in range(len(ids)):
            offer(i)
        while queue:
            _, i, x, y, made = heapq.heappop(queue)
            j = after[i]
            if ids[i] != x or j < 0 or ids[j] != y:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j] = made, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [x for x in ids if x >= 0]

    def encode_pieces(self, pieces: Sequence[str]) -> list[list[int]]:
        """The ids of words as the pre-tokenizer leaves them."""
        proposed = [self._propose(p) for p in pieces]
        lengths = np.fromiter((len(p or ()) for p in proposed), np.int64, len(proposed))
        flat = np.fromiter((i for p in proposed for i in p or ()), np.int64, int(lengths.sum()))
        word = np.repeat(np.arange(len(proposed)), lengths)
        pair = np.flatnonzero(word[1:] == word[:-1])
        keys, which = np.unique(flat[pair] * self._size + flat[pair + 1], return_inverse=True)
        holds = self._borders_hold(keys // self._size, keys % self._size)
        for i in {*word[pair[~holds[which]]].tolist(), *(i for i, p in enumerate(proposed) if p is None)}:
            proposed[i] = self.merge(pieces[i])
        return proposed

    def encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        """The ids of chunks without white space: special tokens, then the words of the rest."""
        found: list[list[int | str]] = []
        for chunk in chunks:
            if chunk.isascii() and chunk.isalpha():
                found.append([chunk.lower()])
                continue
            parts = self._split_special.split(chunk) if self._split_special else [chunk]
            row: list[int | str] = []
            for i, part in enumerate(parts):
                if i % 2:
                    row.append(self.special[part])
                elif part:
                    row += [p for p, _ in self._pieces(self._normalise(part))]
            found.append(row)
        pieces = list({p for row in found for p in row if isinstance(p, str)})
        ids = dict(zip(pieces, self.encode_pieces(pieces)))
        return [[i for p in row for i in (ids[p] if isinstance(p, str) else [p])] for row in found]

    def decode(self, ids: np.ndarray) -> str:
        """The token strings, special ones too, joined by spaces: a tokenizer file without a
        decoder asks for no more."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def _load(tokenizer: str) -> tuple[MergeTable, ChunkEncoder]:
    table = MergeTable(tokenizer)
    return table, ChunkEncoder(table.encode_chunks)


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every text of ``documents`` (doc_id, text) and decode its ids again.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit) and decoded. A null or empty
    text has no ids and decodes to an empty text. Repeated rows each give a row."""
    from tremor.llm.encoding import slices, tokenizer_text

    tokenizer = tokenizer_text(tokenizer_path)

    def convert(batches):
        import pandas as pd

        table, encoder = _load(tokenizer)
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                ids, n = encoder.encode(texts[a:b])
                each = np.split(ids, np.cumsum(n)[:-1])
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[a:b].astype("Int64").to_numpy(),
                        "n_tokens": n,
                        "ids": [x.astype("<u4").tobytes() for x in each],
                        "decoded": [table.decode(x) for x in each],
                    }
                )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInPandas(convert, "doc_id bigint, n_tokens bigint, ids binary, decoded string")
