"""Quality classifier for graded ratings: a cumulative-link regression on hashed text features.

One weight vector, shared by all grades, turns a text into a score; ordered thresholds cut the score
line into grades. The model gives the expected grade of a text and the probability that it reaches a
grade, which can serve as a selection threshold. It is fitted on a bounded sample of rated texts and
then applied to every document where it lies.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1 << 18


def hashed_features(text: str | None) -> np.ndarray:
    """Sorted feature numbers of a whole text: its distinct words, and how it is written.

    The latter are shares of capitals, of marks and of words that repeat the word before, each rounded
    to a power of two. A text without words has no features.
    """
    words = (text or "").split()
    if not words:
        return np.empty(0, dtype=np.int32)
    lowered = (text or "").lower().split()
    bare = {w.strip(".,;:!?()\"'") for w in set(lowered)}
    n, chars = len(words), max(1, len(text) - text.count(" "))
    letters = sum(map(str.isalpha, text))
    shares = {
        "capitals": sum(w.isupper() and len(w) > 1 for w in words) / n,
        "marks": 1 - letters / chars,
        "echoes": sum(map(str.__eq__, lowered, lowered[1:])) / n,
        "variety": 1 - len(bare) / n,
    }
    shape = [f"<{name} {int(np.log2(share * 64 + 1))}>" for name, share in shares.items()]
    return np.unique([zlib.crc32(f.encode("utf-8", "replace")) % DIMENSIONS for f in (*bare, *shape)]).astype(np.int32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, safe for large arguments."""
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Weights by feature number and increasing thresholds between the grades 0, 1, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the probabilities of reaching grade 1, 2, ..."""
        return sigmoid(scores[:, None] - self.thresholds[None, :])

    def rate(self, text: Column, grade: int) -> Column:
        """(expected, tail): the expected grade of a text and the probability of ``grade`` or better.

        A text without words is rated 0 in both.
        """
        model = self

        @F.pandas_udf("expected double, tail double")
        def rated(texts: pd.Series) -> pd.DataFrame:
            found = [hashed_features(t) for t in texts]
            tails = model.tails(np.array([model.weights[f].sum() for f in found], dtype=float))
            tails[[not len(f) for f in found]] = 0
            return pd.DataFrame({"expected": tails.sum(axis=1), "tail": tails[:, grade - 1]})

        return rated(text)


def fit(features: list[np.ndarray], grades: np.ndarray, steps: int = 500, penalty: float = 2e-2, rate: float = 0.05, least: int = 10) -> OrdinalModel:
    """Maximum penalised likelihood of P(grade <= k) = logistic(threshold k - score), by Adam.

    Grades weigh alike however many texts have them. Thresholds stay in order because only the
    logarithms of their distances are fitted.

    Features of fewer than ``least`` texts get no weight. Otherwise a text's rare words explain its grade, and the
    words that tell toxic texts apart, a few among hundreds, learn little.
    """
    top = int(grades.max(initial=1))
    index = np.concatenate([*features, np.empty(0, dtype=np.int32)]).astype(np.int64)
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    common = np.bincount(index, minlength=DIMENSIONS)[index] >= least
    index, row = index[common], row[common]
    share = 1 / np.maximum(np.bincount(grades, minlength=top + 1), 1)[grades]
    share /= max(share.sum(), 1e-12)
    theta = np.concatenate([np.zeros(DIMENSIONS), [-1.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, start, gaps = theta[:DIMENSIONS], theta[DIMENSIONS], np.exp(theta[DIMENSIONS + 1 :])
        cuts = start + np.concatenate([[0], np.cumsum(gaps)])
        scores = np.bincount(row, weights=weights[index], minlength=len(features))
        below = np.column_stack([np.zeros(len(scores)), sigmoid(cuts[None, :] - scores[:, None]), np.ones(len(scores))])
        at = np.arange(len(scores))
        low, high = below[at, grades], below[at, grades + 1]
        by_score = share * (high + low - 1)
        slope = below * (1 - below) / np.maximum(high - low, 1e-9)[:, None] * share[:, None]
        by_cut = np.zeros(top + 2)
        np.add.at(by_cut, grades + 1, slope[at, grades + 1])
        np.add.at(by_cut, grades, -slope[at, grades])
        by_cut = by_cut[1:-1]
        by_gap = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate([np.bincount(index, weights=by_score[row], minlength=DIMENSIONS) - penalty * weights / 10, [by_gap[0]], by_gap[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    cuts = theta[DIMENSIONS] + np.concatenate([[0], np.cumsum(np.exp(theta[DIMENSIONS + 1 :]))])
    return OrdinalModel(theta[:DIMENSIONS].astype(np.float32), cuts)


def fit_ratings(docs: DataFrame, ratings: DataFrame, *, key: str = "doc_id", text: str = "text", sample: int = 6000) -> OrdinalModel:
    """A model from ``ratings`` (key, grade), with grades counted from 0.

    At most ``sample`` rated documents are used, chosen by the hash of their id; this bounds what the
    driver holds. Of texts that share an id, one is used. Null grades and documents without a rating are left
    out. Without any rated document the model knows nothing and gives every text the same score.
    """
    rated = ratings.select(ratings[f"`{key}`"].alias("id"), F.col("grade").cast("int").alias("grade")).where("grade is not null and id is not null")
    chosen = rated.orderBy(F.xxhash64("id"), "id", "grade").limit(sample)

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([hashed_features(t) for t in texts], dtype=object)

    texts = docs.select(docs[f"`{key}`"].alias("id"), docs[f"`{text}`"].alias("text"))
    measured = texts.join(F.broadcast(chosen.select("id").distinct()), "id").select("id", features("text").alias("features"))
    rows = measured.groupBy("id").agg(F.min("features").alias("features")).join(F.broadcast(chosen), "id").toPandas()
    return fit([np.asarray(f, dtype=np.int32) for f in rows["features"]], rows["grade"].to_numpy(dtype=np.int64))
