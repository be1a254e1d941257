"""Token ids of many texts at a time, looked up per chunk: a word, or what stands between two.

A byte-pair tokenizer that lower-cases, drops white space and parts letters from other characters
encodes each chunk on its own, so the ids of a text are those of its chunks in order. Text repeats
its words, so every distinct chunk is encoded once per Python worker and whole batches are cut and
assembled with array operations.
"""

from __future__ import annotations

import ctypes
import functools
import itertools
import os
import re
import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Chunks remembered per worker; a table that has grown beyond it starts afresh with the next texts.
REMEMBERED = 700_000

# A full stop or comma that ends a word before white space is a piece of its own for the
# tokenizer, so it can be parted from the word, which is then met more often. The pattern starts
# with the stop itself, as a search for two characters skips all others quickly.
_STOPS = re.compile(rb"([.,])(?<=[A-Za-z].)(?=[ \n])")

# Kinds of bytes. _FIRST begins U+00C0 to U+00FF, all of them letters but two. Letters are parted
# from ASCII characters that are none, but not from an apostrophe before them, as in "it's".
_SPACE, _MARK, _APOSTROPHE, _LETTER, _FIRST, _OTHER = range(6)


def _kinds(*groups: tuple[bytes, int], rest: int) -> bytes:
    """A table for ``bytes.translate`` that gives each byte the kind of its group."""
    kinds = {b: kind for group, kind in groups for b in group}
    return bytes(kinds.get(b, rest) for b in range(256))


_WHITE = (string.whitespace.encode(), _SPACE)
_LETTERS = (string.ascii_letters.encode(), _LETTER)
_KINDS = _kinds((bytes(range(128)), _MARK), _WHITE, _LETTERS, (b"'", _APOSTROPHE), (b"\xc3", _FIRST), rest=_OTHER)
_UNCUT = _kinds(_WHITE, rest=_OTHER)  # for texts that are cut at white space only
# Whether a chunk starts at a byte, by the kind of the byte before it (times 8) and its own.
_STARTS = np.zeros(64, bool)
_STARTS[_SPACE * 8 + 1 : _SPACE * 8 + 6] = True
_STARTS[[_LETTER * 8 + _MARK, _LETTER * 8 + _APOSTROPHE, _MARK * 8 + _LETTER]] = True

# Characters of text split into chunks at one time.
SLICE_CHARS = 2_000_000


def slices(texts: Sequence[str | None], chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``chars`` characters (at least one text each)."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def release() -> None:
    """Give freed memory back to the system at the end of a task. Spark keeps Python workers for
    later stages, where what they still hold would count against the executor."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def chunks_of(text: str | None) -> list[bytes]:
    """The chunks of a text, parted at the six ASCII white-space characters.

    ASCII letters are lower-cased first, as the tokenizer does later, unless that could matter
    earlier: for the spelling of a special token, or before a combining accent."""
    raw = _STOPS.sub(rb" \1", (text or "").encode())
    if b"<|" not in raw and b"\xcc" not in raw and b"\xcd" not in raw:
        raw = raw.lower()
    return raw.split()


def _cut(texts: Sequence[str | None]) -> tuple[pa.Array, np.ndarray]:
    """The chunks of all texts, one after the other, and the number of chunks before each text
    and after the last. Letters of A-Z are lower-cased under the conditions of ``chunks_of``;
    where they don't hold, chunks end only at white space."""
    raw, kinds = [], []
    for text in texts:
        t = (text or "").encode()
        whole = b"<|" in t or b"\xcc" in t or b"\xcd" in t
        raw.append(t if whole else t.lower())
        kinds.append(t.translate(_UNCUT if whole else _KINDS))
    begin = np.cumsum([0, *(len(t) + 1 for t in raw)])
    text = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    kind = np.frombuffer(bytearray(b"\0").join([b"", *kinds, b""]), np.uint8)  # one space ahead
    first = np.flatnonzero(kind == _FIRST)
    second = text[first]  # the byte after the first one, as ``kind`` is one ahead
    first = first[(second != 0x97) & (second != 0xB7)]
    kind[first] = kind[first + 1] = _LETTER
    starts = _STARTS[(kind[:-1] << 3) | kind[1:]]
    solid = kind[1:] != _SPACE
    chars = text[solid]
    offsets = np.append(np.flatnonzero(starts[solid]), len(chars))
    chunks = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(chars)]
    )
    return chunks, np.searchsorted(np.flatnonzero(starts), begin)


class _Numbers(dict):
    """Numbers chunks in the order in which they are first looked up, and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[bytes] = []

    def __missing__(self, chunk: bytes) -> int:
        self.new.append(chunk)
        number = self[chunk] = len(self)
        return number


class ChunkEncoder:
    """Encodes texts with ``encode``, which gives the ids of each of a list of chunks."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], remembered: int = REMEMBERED):
        self._encode = encode
        self._remembered = remembered
        self.forget()

    def forget(self) -> None:
        """Drop all chunks learnt so far."""
        self._known = _Numbers()
        self._ids = np.empty(1 << 16, np.uint32)
        self._starts = np.zeros(1 << 14, np.int64)
        self._used = 0

    def _learn(self) -> None:
        """Encode the chunks that have a number but no ids yet."""
        chunks, self._known.new = self._known.new, []
        found = self._encode([c.decode() for c in chunks])
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(lengths.sum()))
        first, used = len(self._known) - len(chunks), self._used
        while used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
        while first + len(chunks) + 1 > len(self._starts):
            self._starts = np.concatenate([self._starts, np.zeros_like(self._starts)])
        self._ids[used : used + len(ids)] = ids
        self._starts[first + 1 : first + len(chunks) + 1] = used + np.cumsum(lengths)
        self._used = used + len(ids)

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after the other, and the number of ids of each text.

        A null text has no ids."""
        chunks, before = _cut(texts)
        chunks = chunks.dictionary_encode()
        if len(self._known) > self._remembered:
            self.forget()
        numbers = np.fromiter(map(self._known.__getitem__, chunks.dictionary.to_numpy(False).tolist()), np.int64)
        at = numbers[chunks.indices.to_numpy()]
        if self._known.new:
            self._learn()
        starts = self._starts[at]
        lengths = self._starts[at + 1] - starts
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._ids[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]
        bounds = np.concatenate([[0], ends])[before]
        return ids, np.diff(bounds)


@functools.lru_cache(maxsize=2)
def library_encoder(tokenizer: str) -> ChunkEncoder:
    """An encoder that asks the tokenizers library, given the text of its JSON file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    model.no_truncation()
    model.no_padding()

    word = model.model.tokenize
    # The model knows accented letters by other characters, which the tokens of each letter show.
    accented = [chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha()]
    suffix = model.model.end_of_word_suffix or ""
    shown = model.encode_batch(accented, add_special_tokens=False)
    spelling = {ord(c): "".join(e.tokens).removesuffix(suffix) for c, e in zip(accented, shown)}
    letters = re.compile(f"[a-z{''.join(accented)}]+").fullmatch

    def joined(chunks: list[str]) -> Iterator[list[int]]:
        # Chunks joined by spaces are encoded as they are alone, with less overhead for each;
        # the place of every id in the joined text tells its chunk.
        groups = [chunks[i : i + 64] for i in range(0, len(chunks), 64)]
        for group, e in zip(groups, model.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
            ends = np.cumsum([len(c) + 1 for c in group])
            places = np.fromiter((a for a, _ in e.offsets), np.int64, len(e))
            bounds = np.searchsorted(places, ends).tolist()
            ids = e.ids
            yield from (ids[a:b] for a, b in zip([0, *bounds], bounds))

    def encode(chunks: list[str]) -> list[list[int]]:
        # Nothing splits a run of such letters, so it goes straight to the byte-pair model.
        plain = [letters(c) is not None for c in chunks]
        others = joined([c for c, p in zip(chunks, plain) if not p])
        return [
            [t.id for t in word(c if c.isascii() else c.translate(spelling))] if p else next(others)
            for c, p in zip(chunks, plain)
        ]

    return ChunkEncoder(encode)


def tokenizer_text(path: str) -> str:
    """The JSON text of a tokenizer file, read once by the driver and sent with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
