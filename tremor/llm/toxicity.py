"""A toxicity classifier that doesn't mind which group of people a text mentions.

A text is the set of its words and word beginnings, hashed into buckets; the score is a
logistic function of the weights of the buckets it holds. Besides the usual loss, fitting
penalises every change of score when the identity terms of a labelled text are swapped for
their counterparts ("he" for "she", one religion for another). So a neutral mention can't
earn weight of its own just because hostile texts name that group more often.

Fitting takes a bounded sample of labelled texts on the driver; scoring is one pass over all
documents without a shuffle.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.llm.encoding import release, slices
from tremor.llm.word_hashes import Words

BUCKETS = 1 << 20

# Bytes of the word beginnings that are features besides the whole word.
BEGINNINGS = (4, 5, 6, 7, 8)

# Labelled texts that fitting takes at most, in expectation, of each label.
SAMPLE = 2500

# Identity terms and their counterparts, each swapped for the other.
COUNTERPARTS = (
    ("he", "she"), ("him", "her"), ("man", "woman"), ("men", "women"), ("boy", "girl"),
    ("gay", "straight"), ("black", "white"), ("muslim", "christian"), ("jewish", "catholic"),
    ("immigrant", "citizen"), ("old", "young"), ("il", "elle"), ("homme", "femme"),
    ("er", "sie"), ("mann", "frau"), ("él", "ella"), ("hombre", "mujer"),
)

_SWAP = {a: b for pair in COUNTERPARTS for a, b in (pair, pair[::-1])}
_TERMS = re.compile(r"\b(" + "|".join(_SWAP) + r")\b", re.IGNORECASE)


@dataclasses.dataclass(frozen=True)
class Classifier:
    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """The probability that each text is toxic; an empty or null one has the lowest."""
        text, bucket = _features(texts, self.weights)
        total = np.bincount(text, self.weights[bucket], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def _features(texts: Sequence[str | None], weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, bucket) pairs; with ``weights``, only those that carry one."""
    words = Words([re.sub(r"[^\w\s]+", " ", t or "") for t in texts])
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    long = words.ends - words.starts
    found = []
    for length in (None, *BEGINNINGS):
        which = slice(None) if length is None else long > length
        bucket = (words.hashes(length)[which] & np.uint64(BUCKETS - 1)).astype(np.int64)
        pair = text[which] * BUCKETS + bucket
        found.append(pair if weights is None else pair[weights[bucket] != 0])
    pairs = np.unique(np.concatenate(found))
    return pairs // BUCKETS, pairs % BUCKETS


def swap_terms(text: str) -> str:
    """The text with each identity term replaced by its counterpart."""
    return _TERMS.sub(lambda m: _SWAP[m[0].lower()], text)


def fit(
    texts: Sequence[str],
    toxic: Sequence[int],
    fairness: float = 1.0,
    sparsity: float = 2e-4,
    steps: int = 300,
) -> Classifier:
    """Fit to labelled texts. ``fairness`` weighs the penalty for changes under swapped terms,
    ``sparsity`` the one that keeps all but telling buckets at zero. Without texts of both labels
    nothing tells them apart, and every text has the lowest score."""
    y = np.asarray(toxic, np.float64)
    n = len(y)
    if not n or y.all() or not y.any():
        return Classifier(np.zeros(BUCKETS, np.float32), -20.0)
    parts = [(a, *_features(texts[a:b])) for a, b in slices(texts)]
    row, bucket = np.concatenate([a + r for a, r, _ in parts]), np.concatenate([b for _, _, b in parts])

    # Only buckets that several texts of one label hold, and far more often than the other's.
    in_toxic = np.bincount(bucket, y[row], minlength=BUCKETS)
    in_clean = np.bincount(bucket, minlength=BUCKETS) - in_toxic
    odds = np.log((in_toxic + 0.5) / (y.sum() + 1)) - np.log((in_clean + 0.5) / (n - y.sum() + 1))
    telling = np.flatnonzero((in_toxic + in_clean >= 3) & (np.abs(odds) > 1))
    column = np.full(BUCKETS, -1)
    column[telling] = np.arange(len(telling))

    def known(row: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = column[bucket]
        return row[at >= 0], at[at >= 0]

    row, bucket = known(row, bucket)
    named = [i for i, t in enumerate(texts) if _TERMS.search(t)]
    swaps = [known(*_features([texts[i], swap_terms(texts[i])])) for i in named]
    # The difference of a text and its swapped version: +1 for buckets lost, -1 for gained.
    d_row, d_at, d_sign = [], [], []
    for i, (side, at) in enumerate(swaps):
        changed = np.setxor1d(at[side == 0], at[side == 1])
        d_row.append(np.full(len(changed), i))
        d_at.append(changed)
        d_sign.append(np.where(np.isin(changed, at[side == 0]), 1.0, -1.0))
    d_row, d_at, d_sign = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (d_row, d_at, d_sign))

    weights, bias = np.zeros(len(telling)), float(np.log(y.mean() / (1 - y.mean())))
    speed, bias_speed = np.full(len(telling), 1e-8), 1e-8
    for _ in range(steps):
        total = np.bincount(row, weights[bucket], minlength=n) + bias
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - y
        slope = np.bincount(bucket, error[row], minlength=len(telling)) / n
        if len(d_row):
            change = np.bincount(d_row, weights[d_at] * d_sign, minlength=len(named))
            slope += fairness * 2 * np.bincount(d_at, change[d_row] * d_sign, minlength=len(telling)) / len(named)
        speed += slope**2
        bias_speed += error.mean() ** 2
        rate = 0.3 / np.sqrt(speed)
        weights -= rate * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity, 0)
        bias -= 0.3 * error.mean() / np.sqrt(bias_speed)
    spread = np.zeros(BUCKETS, np.float32)
    spread[telling] = weights
    return Classifier(spread, bias)


def sample_labelled(documents: DataFrame, labels: DataFrame, learn: Column, size: int = SAMPLE) -> pd.DataFrame:
    """About ``size`` texts of each label at most (columns text and toxic), from labelled rows
    where ``learn`` (a condition on doc_id) holds."""
    known = labels.where(learn & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("toxic") == label, min(1.0, size / count)).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).distinct()
    # The chosen ids are as bounded as the sample, so they go to the texts and not the texts to them.
    rows = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    sample = rows.select("text", "toxic", F.xxhash64("text").alias("place")).toPandas()
    return sample.sort_values(["place", "toxic"], ignore_index=True)[["text", "toxic"]]


def score(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """``documents`` with a column ``toxicity`` from 0 to 1, computed from the whole text. All
    other columns stay as they are; an existing one of that name is replaced."""
    weights = np.flatnonzero(classifier.weights)
    sparse = (weights, classifier.weights[weights], classifier.bias)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        full = np.zeros(BUCKETS, np.float32)
        full[sparse[0]] = sparse[1]
        model = Classifier(full, sparse[2])
        for batch in batches:
            texts = batch.tolist()
            parts = [model.score(texts[a:b]) for a, b in slices(texts)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))
        release()

    return documents.withColumn("toxicity", toxicity("text"))
