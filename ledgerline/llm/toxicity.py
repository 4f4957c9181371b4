"""Toxicity grades from a cumulative-link ordinal regression over sparse text features.

A document's features are the words it contains and the beginnings of its words, so that an
insult is recognised with any ending. One weight vector is shared by all severity thresholds:
``P(grade >= k) = sigmoid(score - threshold_k)``, and the expected severity is the sum of those
probabilities. An L1 penalty keeps only the few features that explain the labels, which also
keeps a long clean document from adding up noise.

Labels say only whether a document is toxic. Toxic ones are therefore graded 1 to 3 by how many
telling features they hold compared with other toxic documents.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table, require_columns

#: At most this many labelled documents of each kind are learned from, chosen by a hash. Each then
#: counts for as many as it was chosen from, so that probabilities fit the ratio of all labels.
TRAIN_TOXIC = 2_000
TRAIN_CLEAN = 4_500
GRADES = 3
#: Chosen on held-out labels: about where toxic texts missed and clean ones rejected are fewest.
REJECT_FROM = 0.25
FEATURE_BITS = 22
STEMS = (3, 4, 5, 6)
CACHED_WORDS = 100_000
WORD = re.compile(r"\w+")


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: the word itself and its longer beginnings."""
    parts = [f"{word} "] + [word[:n] for n in STEMS if n < len(word)]
    return [zlib.crc32(p.encode("utf-8", "replace")) >> (32 - FEATURE_BITS) for p in parts]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_ordinal(
    docs: np.ndarray, features: np.ndarray, grades: np.ndarray, counts: np.ndarray,
    penalty: float = 1e-4, steps: int = 600,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and increasing thresholds from (doc, feature) pairs and one grade per document.

    ``counts`` says how many documents each one stands for. Accelerated proximal gradient
    descent on the mean negative log-likelihood plus an L1 penalty. Grades that no document has
    get no threshold.
    """
    n, width = len(grades), int(features.max(initial=0)) + 1
    present, y = np.unique(grades, return_inverse=True)
    cuts, counts = len(present) - 1, counts / counts.mean()
    share = np.array([(counts * (y > k)).mean() for k in range(cuts)])
    theta = -np.log(share / (1 - share))
    w = np.zeros(width)
    v = np.random.default_rng(0).random(width)
    for _ in range(20):  # largest eigenvalue, for a step size that always descends
        v = v / (np.linalg.norm(v) + 1e-12)
        v = np.bincount(features, (counts * np.bincount(docs, v[features], n))[docs], width)
    rate = 1 / (np.linalg.norm(v) / n / 4 + 1)
    ahead, momentum = w, 1.0
    for _ in range(steps):
        s = np.bincount(docs, ahead[features], n)
        edges = np.concatenate([[-np.inf], theta, [np.inf]])
        low, high = _sigmoid(s - edges[y]), _sigmoid(s - edges[y + 1])
        low, high = np.where(y == 0, 1.0, low), np.where(y == cuts, 0.0, high)
        g = np.bincount(features, (counts * (low + high - 1))[docs], width) / n
        step = ahead - rate * g
        new = np.sign(step) * np.maximum(np.abs(step) - rate * penalty, 0)
        nxt = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, w, momentum = new + (momentum - 1) / nxt * (new - w), new, nxt
        p = np.maximum(low - high, 1e-9) / counts
        up = np.array([(low * (1 - low) / p)[y == k + 1].sum() for k in range(cuts)])
        down = np.array([(high * (1 - high) / p)[y == k].sum() for k in range(cuts)])
        theta = np.maximum.accumulate(theta - (up - down) / n + 1e-3 * np.arange(cuts))
        theta -= 1e-3 * np.arange(cuts)
    return w, theta


class ToxicityModel:
    """Feature weights and thresholds; ``score`` and ``severity`` are column expressions."""

    def __init__(self, weights: dict[int, float], thresholds: list[float]):
        self.weights, self.thresholds = weights, thresholds

    def score(self, text: str | Column) -> Column:
        weights = self.weights
        seen: dict[str, tuple[int, ...]] = {}

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            def one(text) -> float:
                found: set[int] = set()
                for word in set(WORD.findall(text.lower())) if text else ():
                    hits = seen.get(word)
                    if hits is None:
                        hits = tuple(f for f in word_features(word) if f in weights)
                        if len(seen) > CACHED_WORDS:
                            seen.clear()
                        seen[word] = hits
                    if hits:
                        found.update(hits)
                return sum(weights[f] for f in sorted(found))

            return texts.map(one, na_action=None).astype(float)

        return score(text)

    def severity(self, score: str) -> Column:
        total = F.lit(0.0)
        for t in self.thresholds:
            total = total + 1 / (1 + F.exp(F.lit(float(t)) - F.col(score)))
        return total

    def toxic(self, score: str) -> Column:
        """Whether the probability of any toxic grade reaches ``REJECT_FROM``."""
        if not self.thresholds:
            return F.lit(False)
        return 1 / (1 + F.exp(F.lit(float(self.thresholds[0])) - F.col(score))) >= REJECT_FROM


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from labelled documents (``labels``: ``doc_id``, ``toxic`` 0 or 1).

    Without both toxic and clean labelled documents there is nothing to learn, and the model
    calls nothing toxic.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    require_columns(labels, ["doc_id", "toxic"], "labels")
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic")
    labelled = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order).limit(TRAIN_TOXIC).union(
        known.where("toxic = 0").orderBy(order).limit(TRAIN_CLEAN)
    )

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        def one(text) -> bytes:
            words = set(WORD.findall(text.lower()))
            return np.array(sorted({f for w in words for f in word_features(w)}), "<u4").tobytes()

        return texts.map(one)

    rows = (
        docs.where("text IS NOT NULL").select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most TRAIN_TOXIC + TRAIN_CLEAN rows
        .dropDuplicates(["text"])
        .select("toxic", features("text").alias("features"))
        .toPandas()
    )
    toxic = rows["toxic"].to_numpy(int)
    if len(set(toxic)) < 2:
        return ToxicityModel({}, [])
    sets = [np.frombuffer(x, "<u4") for x in rows["features"]]
    doc, found = np.repeat(np.arange(len(sets), dtype=np.int32), [len(x) for x in sets]), np.concatenate(sets)
    n1, n0 = toxic.sum(), (1 - toxic).sum()
    inside = np.bincount(found[toxic[doc] == 1], minlength=1 << FEATURE_BITS) + 0.5
    outside = np.bincount(found[toxic[doc] == 0], minlength=1 << FEATURE_BITS) + 0.5
    odds = np.log(inside / (n1 - inside + 1)) - np.log(outside / (n0 - outside + 1))
    telling = np.flatnonzero(
        odds / np.sqrt(1 / inside + 1 / outside + 1 / (n1 - inside + 1) + 1 / (n0 - outside + 1)) > 3
    )
    at = np.full(1 << FEATURE_BITS, -1)
    at[telling] = np.arange(len(telling))
    use = at[found] >= 0
    doc, found = doc[use], at[found[use]]
    held = np.bincount(doc, odds[telling][found], len(toxic))
    limits = np.quantile(held[toxic == 1], [k / GRADES for k in range(1, GRADES)])
    grades = np.where(toxic == 1, 1 + np.searchsorted(limits, held), 0)
    chosen_from = [max(1, labelled[0] / TRAIN_CLEAN), max(1, labelled[1] / TRAIN_TOXIC)]
    weights, thresholds = fit_ordinal(doc, found, grades, np.array(chosen_from)[toxic])
    return ToxicityModel(
        {int(telling[i]): float(weights[i]) for i in np.flatnonzero(weights)}, thresholds.tolist()
    )


def grade_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per input row: ``doc_id, severity`` (0 to 3, expected) and ``toxic``.

    Null and empty texts have no features and get the severity of a text that says nothing.
    """
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.select("doc_id", model.severity("score").alias("severity"),
                         model.toxic("score").alias("toxic"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows that ``grade_documents`` calls toxic."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    scored = docs.select(row, model.score("text").alias("score"))
    return scored.where(~model.toxic("score")).select("row.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity grades for all of ``documents``, learned from ``labels``."""
    docs = read_table(spark, root, "documents")
    return grade_documents(docs, train_toxicity(docs, read_table(spark, root, "labels")))
