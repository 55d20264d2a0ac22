"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams,
trained online by FTRL-proximal.

Each feature keeps its own learning rate, and the L1 term holds a weight at exactly
zero until a feature has proved itself, so the model is a short list of weights that
every executor can hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ordercraft.llm.shared import labelled

#: ASCII characters that are neither letters nor digits part words.
_PARTS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: A word has the value 1, a pair of words this: pairs are many, and most say nothing.
PAIR_VALUE = 0.4


@dataclass(frozen=True)
class FtrlSettings:
    """``alpha`` and ``beta`` shape the per-feature rates, ``l1`` and ``l2`` regularise,
    features fall into ``2 ** bits`` buckets and at most ``examples`` labelled
    documents are learned from, each seen ``passes`` times within its ``block``."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01
    bits: int = 20
    examples: int = 20_000
    passes: int = 2
    block: int = 10_000


def text_features(text: str, bits: int, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text's words, word pairs and pairs with one word between, and
    their values; given ``weights``, only buckets of non-zero weight."""
    words = text.lower().encode("utf-8", "replace").translate(_PARTS).split()
    one = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    with np.errstate(over="ignore"):
        spread = one * np.uint64(0x9E3779B97F4A7C15)
        pairs = (spread[:-1] ^ (one[1:] + np.uint64(1))) * np.uint64(0xC2B2AE3D27D4EB4F)
        skips = (spread[:-2] ^ (one[2:] + np.uint64(2))) * np.uint64(0x165667B19E3779F9)
    buckets = (np.concatenate((spread, pairs, skips)) >> np.uint64(64 - bits)).astype(np.int64)
    place = np.arange(len(buckets)) if weights is None else np.flatnonzero(weights[buckets])
    buckets, first = np.unique(buckets[place], return_index=True)
    return buckets, np.where(place[first] < len(words), 1.0, PAIR_VALUE)


class Ftrl:
    """FTRL-proximal state: a weight follows from the sums ``z`` and ``n`` of its bucket.

    The last bucket is the intercept, which is not regularised.
    """

    def __init__(self, settings: FtrlSettings):
        self.settings = settings
        self.z = np.zeros((1 << settings.bits) + 1)
        self.n = np.zeros_like(self.z)

    def weights(self, at: np.ndarray) -> np.ndarray:
        s, z = self.settings, self.z[at]
        l1 = np.where(at == len(self.z) - 1, 0.0, s.l1)
        rate = (s.beta + np.sqrt(self.n[at])) / s.alpha + s.l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / rate)

    def learn(self, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
        """One step on a text with these features."""
        at, values = np.append(buckets, len(self.z) - 1), np.append(values, 1.0)
        w = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
        n = self.n[at]
        grown = n + gradient**2
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.settings.alpha * w
        self.n[at] = grown


@dataclass(frozen=True)
class ToxicityModel:
    """The non-zero weights by ascending bucket, and the intercept."""

    bits: int
    intercept: float
    buckets: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << self.bits, np.float32)
        table[self.buckets] = self.weights
        return table

    def score(self, text: str | None, table: np.ndarray) -> float:
        """Probability that ``text`` is toxic; a feature counts once however often it occurs."""
        at, values = text_features(text or "", self.bits, table)
        return float(1 / (1 + np.exp(-np.clip(self.intercept + table[at] @ values, -35, 35))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()) -> ToxicityModel:
    """Learn toxicity from the labelled documents that are not held out.

    The learner is sequential: one task reads at most ``settings.examples`` texts in
    a fixed random order.  NULL texts count as empty; NULL labels are left out;
    without any labelled row the model scores every text 0.5.
    """

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = Ftrl(settings)
        examples = ((text_features(t, settings.bits), label) for b in batches for t, label in zip(b["text"], b["label"]))
        while block := list(islice(examples, settings.block)):
            for _ in range(settings.passes):
                for features, label in block:
                    model.learn(*features, label)
        w = model.weights(np.arange(len(model.z)))
        at = np.flatnonzero(w)
        yield pd.DataFrame({"bucket": at, "weight": w[at]})

    examples = (
        labelled(docs, labels, "toxic", settings.examples)
        .repartition(1).sortWithinPartitions(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    )
    found = examples.select("text", "label").mapInPandas(learn, "bucket long, weight double").toPandas()
    own = found["bucket"] == 1 << settings.bits
    found = found[~own].sort_values("bucket"), float(found.loc[own, "weight"].sum())
    return ToxicityModel(settings.bits, found[1], found[0]["bucket"].to_numpy(), found[0]["weight"].to_numpy(np.float32))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each text between 0 and 1; NULL is scored as the empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = model.dense()
        for texts in batches:
            yield pd.Series([model.score(t, table) for t in texts], dtype="float64")

    return score(text)
