"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Few texts are ever confirmed as harmless, so the classifier is trained by
non-negative positive-unlabelled learning: the risk on harmless texts is the
risk on unlabelled texts minus the share that toxic ones add to it, and is kept
from falling below zero. The features are words without case, digits or
punctuation, and word beginnings with the number of different words that have
them, which catches inflected and compound forms. Scoring needs one pass over
the whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prlens.llm.wordspans import Words, byte_slices, mix

MAX_POSITIVES = 1_200      # confirmed toxic texts that the classifier is fitted to, at most
MAX_UNLABELLED = 2_400     # unlabelled texts, at most
MAX_FEATURES = 2_000
LEAST_TEXTS = 3            # toxic texts that a feature must occur in
STEM_BYTES = (5, 6, 7, 8)  # lengths of word beginnings
STEM_LEVELS = (1, 2, 3, 5, 8)  # a stem is a feature of its own from each of these numbers of different words on

_codes = np.arange(256)
_SALT = np.uint64(0xA24BAED4963EE407)
_FOLD = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)
_NOT_LETTER = ~(((_codes >= 97) & (_codes <= 122)) | (_codes >= 128))


def text_features(column: pa.Array, stems: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of each text: document indexes, features and the stem of each feature.

    With ``stems`` (sorted), only features of those stems are returned.
    """
    words = Words(column, _NOT_LETTER, _FOLD)
    names, docs = words.hashes(), words.documents.astype(np.uint64)
    if stems is None:
        _, once = np.unique(mix(names + docs * _SALT), return_index=True)
    else:
        once = np.arange(len(names))
    found = []
    for size in (0, *STEM_BYTES):
        at = once if not size else once[words.ends[once] - words.starts[once] >= size]
        stem = names[at] if not size else mix(words.hasher(words.starts[at], words.starts[at] + size) + np.uint64(size))
        if stems is not None:
            place = np.minimum(np.searchsorted(stems, stem), max(len(stems) - 1, 0))
            hit = stems[place] == stem if len(stems) else np.zeros(len(stem), bool)
            at, stem = at[hit], stem[hit]
        found.append((docs[at], stem, names[at]))
    docs, stem, names = map(np.concatenate, zip(*found))
    _, once = np.unique(mix(mix(stem + docs * _SALT) + names), return_index=True)
    docs, stem = docs[once], stem[once]
    _, first, counts = np.unique(mix(stem + docs * _SALT), return_index=True, return_counts=True)
    docs, stem = docs[first].astype(np.int64), stem[first]
    levels = [(docs[more], mix(stem[more] + np.uint64(level)), stem[more])
              for level in STEM_LEVELS for more in [counts >= level]]
    return tuple(map(np.concatenate, zip(*levels)))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature (sorted), the bias, and the stems that the features are made from (sorted)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    stems: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        total = np.full(len(column), self.bias)
        if len(self.features):
            docs, features, _ = text_features(column, self.stems)
            at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
            hit = self.features[at] == features
            total += np.bincount(docs[hit], self.weights[at[hit]], len(total))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _feature_sets(texts: DataFrame) -> list[np.ndarray]:
    """Features and their stems for each of a bounded number of texts."""

    def distinct(batches):
        for batch in batches:
            for part in byte_slices(batch, "text"):
                docs, features, stems = text_features(part.column("text"))
                order = np.argsort(docs, kind="stable")
                pairs = np.stack([features, stems], 1)[order]
                bounds = np.searchsorted(docs[order], np.arange(part.num_rows + 1))
                sets = [pairs[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary())], ["features"])

    rows = texts.select("text").mapInArrow(distinct, "features binary").collect()
    return [np.frombuffer(row.features, np.uint64).reshape(-1, 2) for row in rows]


def fit_nonnegative(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                    steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Logistic weights that minimise the non-negative positive-unlabelled risk."""
    if not positive or not unlabelled:
        nothing = np.zeros(0, np.uint64)
        return ToxicityModel(nothing, np.zeros(0), float(np.log(max(prior, 1e-6) / (1 - min(prior, 0.999)))), nothing)

    every = np.concatenate(positive)
    names, index, in_positive = np.unique(every[:, 0], return_index=True, return_counts=True)
    stems = every[index, 1]
    others, n_others = np.unique(np.concatenate(unlabelled)[:, 0], return_counts=True)
    at = np.minimum(np.searchsorted(others, names), max(len(others) - 1, 0))
    in_unlabelled = np.where(others[at] == names, n_others[at], 0) if len(others) else np.zeros(len(names))
    p, u = in_positive / len(positive), in_unlabelled / len(unlabelled)
    pooled = (in_positive + in_unlabelled) / (len(positive) + len(unlabelled))
    contrast = (p - u) / np.sqrt(pooled * (1 - pooled) * (1 / len(positive) + 1 / len(unlabelled)) + 1e-12)
    contrast[in_positive < LEAST_TEXTS] = 0
    chosen = np.argsort(-np.abs(contrast), kind="stable")[:MAX_FEATURES]
    chosen = np.sort(chosen[np.abs(contrast[chosen]) > 3])
    features = names[chosen]

    def matrix(sets):
        rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        values = np.concatenate(sets)[:, 0]
        if not len(features):
            return rows[:0], rows[:0]
        at = np.minimum(np.searchsorted(features, values), len(features) - 1)
        hit = features[at] == values
        return rows[hit], at[hit]

    (pr, pc), (ur, uc) = matrix(positive), matrix(unlabelled)
    w = np.zeros(len(features) + 1)
    first, second = np.zeros_like(w), np.zeros_like(w)

    def logits(rows, columns, n):
        return w[-1] + np.bincount(rows, w[:-1][columns], n)

    def gradient(slope, rows, columns):
        return np.append(np.bincount(columns, slope[rows], len(features)), slope.sum())

    for step in range(1, steps + 1):
        zp, zu = logits(pr, pc, len(positive)), logits(ur, uc, len(unlabelled))
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        harmless = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        g = gradient(su / len(su), ur, uc) - gradient(prior * sp / len(sp), pr, pc)
        if harmless < 0:
            g = -g
        else:
            g = g + gradient(prior * (sp - 1) / len(sp), pr, pc)
        g[:-1] += decay * w[:-1]
        first = 0.9 * first + 0.1 * g
        second = 0.999 * second + 0.001 * g * g
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(features, w[:-1], float(w[-1]), np.unique(stems[chosen]))


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, key: str = "doc_id",
                   text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Fit a model to at most ``MAX_POSITIVES`` toxic and ``MAX_UNLABELLED`` unlabelled texts.

    ``usable`` is a condition on the key column that both kinds of text must
    meet, so that other rows can be held out. Texts are chosen by the hash of
    their key. The share of toxic texts is taken over all usable labels. Rows
    with a null label count as unlabelled; without any toxic text every score is
    the share itself.
    """
    order = F.xxhash64(F.col(key))
    known = labels.select(F.col(key), F.col(toxic).alias("toxic")).filter(usable & F.col("toxic").isNotNull())
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    positive = known.filter("toxic = 1").select(key).orderBy(order).limit(MAX_POSITIVES)
    unlabelled = docs.select(key).filter(usable).orderBy(order).limit(MAX_UNLABELLED)
    texts = docs.select(F.col(key), F.col(text).alias("text"))
    sets = [_feature_sets(texts.join(F.broadcast(keys.distinct()), key, "left_semi")) for keys in (positive, unlabelled)]
    return fit_nonnegative(*sets, min(prior, 0.99))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``score`` (0 to 1) of every row's whole text; null and empty texts get the score of no words."""

    def score(batches):
        for batch in batches:
            for part in byte_slices(batch, text):
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), pa.array(model.score(part.column(text)))], [key, "score"])

    return docs.select(key, text).mapInArrow(score, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")
