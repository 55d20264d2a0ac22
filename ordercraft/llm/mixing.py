"""Mixing documents so that the domains reach target shares of the tokens.

Membership is soft: a classifier learned from labelled documents gives each text a
probability per domain, and so an expected number of tokens per domain.  Nonnegative
document rates then bring the expected totals to the targets by projected-gradient
least squares; each step is one Spark aggregate over all documents, and only one
number per domain reaches the driver.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ordercraft.llm.shared import settled

#: Pairs of neighbouring bytes fall into this many buckets.
BUCKETS = 4096
#: Evidence of a text counts as that of so many byte pairs at most: neighbouring pairs
#: say much the same, and memberships stay soft.
EVIDENCE = 5


def _pairs(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8).astype(np.int32)
    return np.bincount((data[:-1] * 31 + data[1:]) % BUCKETS, minlength=BUCKETS) if len(data) > 1 else np.zeros(BUCKETS, int)


@dataclass(frozen=True)
class DomainModel:
    """Log-probability of each byte-pair bucket (columns) and prior of each domain (rows)."""

    domains: list[str]
    likelihood: np.ndarray
    prior: np.ndarray

    def posteriors(self, texts: pd.Series) -> np.ndarray:
        """Probability of each domain for each text; empty texts get the priors."""
        found = np.empty((len(texts), len(self.domains)))
        for at, text in enumerate(texts):
            pairs = _pairs(text)
            fit = self.likelihood @ pairs * (min(1.0, EVIDENCE / max(pairs.sum(), 1))) + self.prior
            found[at] = np.exp(fit - fit.max())
        return found / found.sum(axis=1, keepdims=True)


def fit_domains(labelled: DataFrame, domains: list[str]) -> DomainModel:
    """Learn from ``labelled`` (text, domain); rows of other or no domain are left out.

    Spark adds up one count per domain and bucket.  A domain without examples keeps
    even likelihoods.
    """
    place = {d: at for at, d in enumerate(domains)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(domains), BUCKETS + 1))
        for batch in batches:
            for text, domain in zip(batch["text"], batch["domain"]):
                total[place[domain], :BUCKETS] += _pairs(text)
                total[place[domain], BUCKETS] += 1
        at = np.flatnonzero(total)
        yield pd.DataFrame({"cell": at, "n": total.ravel()[at]})

    cells = (
        labelled.select("text", "domain").where(F.col("domain").isin(domains))
        .mapInPandas(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    )
    total = np.zeros(len(domains) * (BUCKETS + 1))
    total[cells["cell"]] = cells["n"]
    total = total.reshape(len(domains), -1)
    smooth = total[:, :BUCKETS] + 0.5
    prior = total[:, BUCKETS] + 1
    return DomainModel(list(domains), np.log(smooth / smooth.sum(axis=1, keepdims=True)), np.log(prior / prior.sum()))


def expected_tokens(text: Column, model: DomainModel) -> Column:
    """Expected number of tokens (words, as white space parts them) of each domain, as an array."""

    @F.pandas_udf("array<double>")
    def expect(texts: pd.Series) -> pd.Series:
        words = np.array([len(t.split()) if t else 0 for t in texts], float)
        return pd.Series(list(model.posteriors(texts) * words[:, None]), dtype=object)

    return expect(text)


@dataclass(frozen=True)
class Mix:
    """Steps that lead from rate 1 to a document's rate, one number per domain each."""

    domains: list[str]
    steps: list[list[float]] = field(default_factory=list)

    def rate(self, expected: Column) -> Column:
        """How often a document with these expected tokens per domain should be seen."""
        tokens = F.aggregate(expected, F.lit(0.0), lambda a, b: a + b)
        rate = F.lit(1.0)
        for step in self.steps:
            moved = sum((expected[k] * F.lit(s) for k, s in enumerate(step)), F.lit(0.0))
            rate = F.greatest(F.lit(0.0), rate - F.when(tokens > 0, moved / tokens).otherwise(0.0))
        return rate


def fit_mix(expected: DataFrame, targets: dict[str, float], tolerance: float = 1e-3, most_steps: int = 25) -> Mix:
    """Rates that bring the expected tokens of each domain to its share in ``targets``.

    ``expected`` has one array column, in the order of ``targets``.  The total is the
    smallest at which no domain has to shrink: documents of scarce domains are
    repeated rather than others dropped.  Gradients are scaled by the memberships'
    second moments, so a few steps suffice; rates never fall below zero.

    Without any token all rates are 1.  Where no rates reach the targets, as when a
    domain has no document of its own, the nearest ones found are returned with a warning.
    """
    names, k = list(targets), len(targets)
    share = np.array([targets[d] for d in names], float)
    if not (share > 0).all():
        raise ValueError("every target weight must be positive")
    share /= share.sum()
    own = settled(expected.toDF("e"))
    tokens = F.aggregate("e", F.lit(0.0), lambda a, b: a + b)
    first = own.where(tokens > 0).agg(
        *(F.sum(F.col("e")[i]) for i in range(k)),
        *(F.sum(F.col("e")[i] * F.col("e")[j] / tokens) for i in range(k) for j in range(k)),
    ).first()
    mix = Mix(names)
    if first[0] is None:
        return mix
    totals, moments = np.array(first[:k]), np.array(first[k:]).reshape(k, k)
    goal = share * (totals / share).max()
    scale = np.linalg.pinv(moments + 1e-9 * np.trace(moments) * np.eye(k))
    while np.abs(totals - goal).max() > tolerance * goal.sum() and len(mix.steps) < most_steps:
        mix.steps.append((scale @ (totals - goal)).tolist())
        rate = mix.rate(F.col("e"))
        totals = np.array(own.agg(*(F.sum(F.col("e")[i] * rate) for i in range(k))).first(), float)
    if (away := np.abs(totals - goal).max() / goal.sum()) > tolerance:
        warnings.warn(f"the mix is still {away:.1%} of all tokens away from its targets")
    return mix


def copies(rate: Column, doc_id: Column) -> Column:
    """Whole number of times a document is taken: its rate, rounded up or down by a hash
    of its number so that totals are kept on average."""
    chance = F.pmod(F.xxhash64(doc_id), F.lit(1_000_003)) / 1_000_003
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("int")
