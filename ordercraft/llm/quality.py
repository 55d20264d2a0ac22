"""Document quality from a regularised quadratic discriminant.

A text is described by transformed statistics of its characters, words and lines.
Each class has its own mean and covariance, shrunk towards its diagonal; the score
compares the two Gaussian log-densities, computed from Mahalanobis distances with
Cholesky factors kept in the model.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ordercraft.llm.shared import known_labels

#: Character classes by byte of the UTF-8 text: lower case, upper case, digits, white
#: space, full stops and commas, other ASCII signs, bytes of other characters.
_CLASS_OF = np.array([
    6 if c >= 128 else 0 if chr(c).islower() else 1 if chr(c).isupper() else 2 if chr(c).isdigit()
    else 3 if chr(c).isspace() else 4 if chr(c) in ".," else 5
    for c in range(256)
])
_CLASSES = np.eye(7)[_CLASS_OF]

STATISTICS = (
    "words", "word_length", "upper", "digits", "signs", "stops", "distinct_words",
    "repeated_words", "words_with_signs", "distinct_lines", "words_per_line", "longest_word",
)


def _log_share(part: float, whole: float) -> float:
    """Log-odds of a share, kept finite by half a count on either side."""
    return float(np.log((part + 0.5) / (whole - part + 0.5)))


def text_statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of a whole text on scales where they are roughly normal."""
    data = (text or "").encode("utf-8", "replace")
    lower, upper, digits, _, stops, signs, other = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES
    words = data.split()
    n, letters = len(words), lower + upper + other
    lines = [x for x in data.split(b"\n") if x]
    distinct = len(set(words))
    again = sum(map(operator.eq, words[1:], words))
    marked = sum(1 for w in words if not w[-1:].isalnum() and w[-1] < 128 and w[-1:] not in b".,")
    shown = n + letters + digits + stops + signs
    return [
        float(np.log1p(n)),
        float(np.log1p(sum(map(len, words)) / max(n, 1))),
        _log_share(upper, letters),
        _log_share(digits, shown),
        _log_share(signs, shown),
        _log_share(stops, shown),
        float(np.log((distinct + 1) / (n + 1) ** 0.8)),
        _log_share(again, max(n - 1, 0)),
        _log_share(marked, n),
        _log_share(len(set(lines)), len(lines)),
        float(np.log1p(n / max(len(lines), 1))),
        float(np.log((max(map(len, words), default=0)) + 1)),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Per class: mean, Cholesky factor of the inverse covariance, and log prior minus
    half the log determinant."""

    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``statistics``."""
        density = [
            offset - 0.5 * np.square((statistics - mean) @ whitener).sum(axis=1)
            for mean, whitener, offset in zip(self.means, self.whiteners, self.offsets)
        ]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0], -35, 35)))


def fit_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Learn both classes' moments from every labelled document that is not held out.

    Counts, sums and sums of products are added up by Spark; only 2 x (1 + d + d * d)
    numbers reach the driver.  ``shrinkage`` is the weight of the diagonal in each
    covariance.  A class without examples gets the moments of the other, and
    without any labelled row every score is 0.5.
    """
    d = len(STATISTICS)

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, d + 1, d + 1))
        for batch in batches:
            rows = np.array([[1.0, *s] for s in batch["statistics"]]).reshape(-1, d + 1)
            for k in (0, 1):
                own = rows[batch["label"].to_numpy() == k]
                total[k] += own.T @ own
        if total[:, 0, 0].any():
            yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts], dtype=object)

    # a dozen numbers per document meet the labels, not the texts
    described = docs.select("doc_id", statistics("text").alias("statistics"))
    cells = (
        described.join(known_labels(labels, "quality"), "doc_id").select("statistics", "label")
        .mapInPandas(moments, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    )
    total = np.zeros(2 * (d + 1) ** 2)
    total[cells["cell"]] = cells["value"]
    total = total.reshape(2, d + 1, d + 1)
    counts = total[:, 0, 0].copy()
    for k in (0, 1):
        if not counts[k]:
            total[k] = total[1 - k] if counts[1 - k] else np.eye(d + 1)
    means, whiteners, offsets = [], [], []
    for moment, count in zip(total, counts):
        n = moment[0, 0]
        mean = moment[0, 1:] / n
        spread = moment[1:, 1:] / n - np.outer(mean, mean)
        own = np.diag(np.maximum(np.diag(spread), 1e-3))
        factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * own + 1e-6 * np.eye(d))
        means.append(mean)
        whiteners.append(np.linalg.inv(factor).T)
        offsets.append(np.log((count + 1) / (counts.sum() + 2)) - np.log(np.diag(factor)).sum())
    return QualityModel(np.array(means), np.array(whiteners), np.array(offsets))


def quality(text: Column, model: QualityModel) -> Column:
    """Score of each text between 0 and 1, higher for better texts; NULL counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([text_statistics(t) for t in texts]).reshape(-1, len(STATISTICS))
        return pd.Series(model.scores(rows), dtype="float64")

    return score(text)
