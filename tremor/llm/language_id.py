"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each white-space separated word byte by byte in both directions and gives
every byte a probability for each language; a document's probabilities are the mean over all
its bytes. As words are read on their own, each distinct word runs through the network once
per Python worker, however often it occurs. It is trained in numpy by backpropagation through
time on a bounded sample of documents.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.llm.encoding import chunks_of, release, slices
from tremor.llm.names import unused

UNKNOWN = "und"
WINDOW = 20  # bytes read at one time; longer words are read in pieces
HIDDEN = 20
SAMPLE = 300  # documents of each language that training takes at most, in expectation
WORDS = 24_000  # words that training takes at most
REMEMBERED = 500_000

_LETTER = re.compile(r"[^\W\d_]")


def pieces(text: str | None) -> list[bytes]:
    """The words of a text, without regard to the case of A-Z, in pieces of the window."""
    words = chunks_of(text)
    if all(len(w) <= WINDOW for w in words):
        return words
    return [w[i : i + WINDOW] for w in words for i in range(0, len(w), WINDOW)]


def _batch(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes by step and word, 0 where a word has ended, and the mask of real bytes."""
    longest = max(map(len, words))
    table = np.frombuffer(b"".join(w.ljust(longest, b"\0") for w in words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return table.reshape(len(words), longest).T, np.arange(longest)[:, None] < lengths


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclasses.dataclass
class Network:
    """Weights of both directions (inputs by byte, recurrent ones) and of the output."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, languages: list[str], seed: int = 3) -> "Network":
        rng = np.random.default_rng(seed)
        weights = {"out": np.zeros((2 * HIDDEN, len(languages))), "bias": np.zeros(len(languages))}
        for way in ("forth", "back"):
            weights[f"{way}_byte"] = rng.normal(0, 0.3, (256, 3 * HIDDEN))
            weights[f"{way}_gates"] = rng.normal(0, HIDDEN**-0.5, (HIDDEN, 2 * HIDDEN))
            weights[f"{way}_state"] = rng.normal(0, HIDDEN**-0.5, (HIDDEN, HIDDEN))
        return cls(languages, {k: v.astype(np.float32) for k, v in weights.items()})

    def _read(self, way: str, data: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The hidden states after each byte in one direction."""
        w = self.weights
        state = np.zeros((data.shape[1], HIDDEN), np.float32)
        states = np.empty((*data.shape, HIDDEN), np.float32)
        for t in range(len(data)) if way == "forth" else range(len(data) - 1, -1, -1):
            x = w[f"{way}_byte"][data[t]]
            gates = _sigmoid(x[:, : 2 * HIDDEN] + state @ w[f"{way}_gates"])
            renew, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + (reset * state) @ w[f"{way}_state"])
            renew = renew * mask[t][:, None]
            if keep is not None:
                keep.append((t, state, renew, reset, new))
            state = state + renew * (new - state)
            states[t] = state
        return states

    def _output(self, states: np.ndarray) -> np.ndarray:
        x = states @ self.weights["out"] + self.weights["bias"]
        x = np.exp(x - x.max(axis=-1, keepdims=True))
        return x / x.sum(axis=-1, keepdims=True)

    def word_sums(self, words: Sequence[bytes]) -> np.ndarray:
        """For each word, the sum over its bytes of each language's probability."""
        sums = np.zeros((len(words), len(self.languages)), np.float32)
        order = np.argsort([len(w) for w in words], kind="stable")
        for start in range(0, len(order), 4096):
            part = order[start : start + 4096]
            data, mask = _batch([words[i] for i in part])
            states = np.concatenate([self._read(way, data, mask) for way in ("forth", "back")], axis=2)
            sums[part] = (self._output(states) * mask[..., None]).sum(axis=0)
        return sums

    def slopes(self, words: Sequence[bytes], language: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean loss per byte, back through time in both directions."""
        w, data_mask = self.weights, _batch(words)
        data, mask = data_mask
        kept: dict[str, list] = {"forth": [], "back": []}
        states = np.concatenate([self._read(way, data, mask, kept[way]) for way in kept], axis=2)
        error = self._output(states)
        error[:, np.arange(len(words)), language] -= 1
        error *= mask[..., None] / mask.sum()
        found = {"out": np.tensordot(states, error, ((0, 1), (0, 1))), "bias": error.sum(axis=(0, 1))}
        into = error @ w["out"].T
        for way, part in (("forth", slice(0, HIDDEN)), ("back", slice(HIDDEN, None))):
            by_byte = np.zeros_like(w[f"{way}_byte"])
            gates, inner = np.zeros_like(w[f"{way}_gates"]), np.zeros_like(w[f"{way}_state"])
            later = np.zeros((len(words), HIDDEN), np.float32)
            for t, state, renew, reset, new in reversed(kept[way]):
                later = later + into[t][:, part]
                d_new = later * renew * (1 - new**2)
                d_mixed = d_new @ w[f"{way}_state"].T
                d_gates = np.concatenate(
                    [later * (new - state) * renew * (1 - renew), d_mixed * state * reset * (1 - reset)], axis=1
                )
                d_gates *= mask[t][:, None]
                inner += (reset * state).T @ d_new
                gates += state.T @ d_gates
                np.add.at(by_byte, data[t], np.concatenate([d_gates, d_new], axis=1))
                later = later * (1 - renew) + d_mixed * reset + d_gates @ w[f"{way}_gates"].T
            found |= {f"{way}_byte": by_byte, f"{way}_gates": gates, f"{way}_state": inner}
        return found


def train(texts: Sequence[str], languages: Sequence[str], passes: int = 4, words: int = WORDS) -> Network:
    """Train on the words of labelled texts, equally many draws for each language. If no text
    has both words and a language, the network only knows ``UNKNOWN``."""
    by_language = {n: [w for t, x in zip(texts, languages) if x == n for w in pieces(t)] for n in sorted(set(languages))}
    by_language = {n: w for n, w in by_language.items() if w}
    names = list(by_language)
    network = Network.new(names or [UNKNOWN])
    rng = np.random.default_rng(5)
    if len(by_language) < 2:
        return network
    each = words // len(by_language)
    drawn = [(w[i], names.index(n)) for n, w in by_language.items() for i in rng.integers(0, len(w), each)]
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.weights.items()}
    step, size = 0, 256
    last = passes * (len(drawn) // size)
    for _ in range(passes):
        order = rng.permutation(len(drawn))
        for start in range(0, len(order) - size + 1, size):
            part = [drawn[i] for i in order[start : start + size]]
            slopes = network.slopes([w for w, _ in part], np.array([n for _, n in part]))
            step += 1
            rate = 0.01 * (1 - 0.95 * step / last)
            for k, slope in slopes.items():
                first, second = moment[k]
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                scale = np.sqrt(second / (1 - 0.99**step)) + 1e-8
                network.weights[k] -= (rate * first / (1 - 0.9**step) / scale).astype(np.float32)
    return network


class Identifier:
    """Document probabilities from a network, with the sums of words it has met."""

    def __init__(self, network: Network):
        self.network = network
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._sums = np.zeros((1 << 14, len(self.network.languages)), np.float32)

    def probabilities(self, texts: Sequence[str | None]) -> np.ndarray:
        """The mean probability over all bytes of each text; zeros if it has none."""
        words = [pieces(t) for t in texts]
        flat = [w for x in words for w in x]
        new = list(set(flat) - self._known.keys())
        if len(self._known) + len(new) > REMEMBERED:
            self._forget()
            new = list(set(flat))
        if new:
            first = len(self._known)
            while first + len(new) > len(self._sums):
                self._sums = np.concatenate([self._sums, np.zeros_like(self._sums)])
            self._sums[first : first + len(new)] = self.network.word_sums(new)
            self._known.update(zip(new, range(first, first + len(new))))
        at = np.fromiter(map(self._known.__getitem__, flat), np.int64, len(flat))
        bounds = np.cumsum([0, *map(len, words)])
        sums = np.concatenate([np.zeros((1, self._sums.shape[1])), np.cumsum(self._sums[at], axis=0, dtype=np.float64)])
        total = sums[bounds[1:]] - sums[bounds[:-1]]
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def sample_labelled(documents: DataFrame, learn: Column, size: int = SAMPLE) -> pd.DataFrame:
    """About ``size`` documents of each language at most (columns text and lang), from rows
    with a text and a language where ``learn`` (a condition on doc_id) holds."""
    known = documents.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = F.lit(0.0)
    for row in known.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == row["lang"], min(1.0, size / row["count"])).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    return chosen.select("text", "lang").orderBy("lang", F.xxhash64("text")).toPandas()


def identify(documents: DataFrame, network: Network) -> DataFrame:
    """``documents`` with the columns ``lang_pred`` and ``lang_score``, from the whole text.

    A text that is null or has no letter is ``und`` with a score of 0. All other columns stay as
    they are; existing ones of those names are replaced."""

    @F.pandas_udf("lang_pred string, lang_score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        identifier = Identifier(network)
        names = np.array([*network.languages, UNKNOWN], object)
        for batch in batches:
            texts = batch.tolist()
            found = [identifier.probabilities(texts[a:b]) for a, b in slices(texts)]
            chance = np.concatenate(found) if found else np.zeros((0, len(names) - 1))
            letters = np.array([bool(t and _LETTER.search(t)) for t in texts], bool)
            best = np.where(letters, chance.argmax(axis=1), -1)
            score = np.where(letters, np.clip(chance.max(axis=1, initial=0), 0, 1), 0.0)
            yield pd.DataFrame({"lang_pred": names[best], "lang_score": score})
        del identifier
        release()

    found = unused(documents, "_language")
    rows = documents.withColumn(found, language("text"))
    rows = rows.withColumn("lang_pred", F.col(f"{found}.lang_pred"))
    return rows.withColumn("lang_score", F.col(f"{found}.lang_score")).drop(found)
