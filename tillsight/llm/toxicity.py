"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Unlabelled text holds toxic documents too, so calling it all clean would teach
the wrong thing.  The risk of a classifier on clean text is instead estimated as
its risk on unlabelled text less the share that toxic documents have in it, and
never taken below zero, which would let a model learn its few positives by heart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import Texts, add_columns, text_slices
from tillsight.llm.samples import sampled
from tillsight.llm.words import NOT_WORD, Words, mixed, span_codes

#: Hashed words that have a weight, and the most documents that a classifier is fitted on.
FEATURES, TOXIC, UNLABELLED = 1 << 20, 5_000, 20_000
#: Features that are fitted: how many, how many documents must have them, and how many standard errors apart.
TELLING, LEAST_DOCS, CLEAR = 256, 3, 4.5
#: Bytes of a word's stems, and how many words with one a text must have.
STEMS, OFTEN = (5, 6, 7, 8), (1, 2, 3, 5)
EPOCHS, STEPS, RATE, DECAY = 40, 20, 0.03, 1e-3


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature of the distinct words of the texts and of their stems.

    A stem is a word's first bytes.  How many distinct words of a text share one
    tells more than that one does, so each of ``OFTEN`` is a feature of its own.
    """
    words = Words(texts, NOT_WORD)
    with np.errstate(over="ignore"):
        row_code = mixed(words.row.astype(np.uint64) + np.uint64(1))
        first = np.unique(words.code ^ row_code, return_index=True)[1]
        size = (words.stop - words.start)[first]
        stems = [first[size > n] for n in STEMS]
        at = np.concatenate([words.start[s] for s in stems])
        end = at + np.repeat(STEMS, list(map(len, stems)))
        row = np.concatenate([words.row[first], *(words.row[s] for s in stems)])
        code = np.concatenate([words.code[first], ~span_codes(words.data, at, end)])
    key, count = np.unique(row * FEATURES + (code % np.uint64(FEATURES)).astype(np.int64), return_counts=True)
    row, code = key // FEATURES, key % FEATURES
    rows, found = [], []
    for n in OFTEN:
        more = count >= n
        rows.append(row[more])
        found.append((code[more] + n * 7919) % FEATURES)
    order = np.argsort(np.concatenate(rows), kind="stable")
    return np.concatenate(rows)[order], np.concatenate(found)[order]


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _telling(toxic: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Features whose share of toxic documents is furthest from their share of unlabelled ones."""
    often, seen = (np.bincount(np.concatenate(p), minlength=FEATURES) for p in (toxic, unlabelled))
    share = (often + seen) / (len(toxic) + len(unlabelled))
    spread = np.sqrt(share * (1 - share) * (1 / len(toxic) + 1 / len(unlabelled))) + 1e-9
    distance = np.abs(often / len(toxic) - seen / len(unlabelled)) / spread
    distance[often + seen < LEAST_DOCS] = 0
    best = np.argsort(-distance, kind="stable")[:TELLING]
    return best[distance[best] > CLEAR]


def _table(docs: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    """Which documents have which of the features, and a last column of ones for the intercept."""
    column = np.full(FEATURES, -1)
    column[features] = np.arange(len(features))
    table = np.zeros((len(docs), len(features) + 1), np.float32)
    table[:, -1] = 1
    for row, found in enumerate(docs):
        at = column[found]
        table[row, at[at >= 0]] = 1
    return table


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> tuple[np.ndarray, float]:
    """Weights and intercept with the lowest non-negative risk under the logistic loss.

    Both lists hold the distinct features of each document; ``prior`` is the share
    of toxic documents in the unlabelled ones.
    """
    features = _telling(toxic, unlabelled)
    tables = [_table(p, features) for p in (toxic, unlabelled)]
    rng = np.random.default_rng(11)
    weight = np.zeros(len(features) + 1)
    weight[-1] = np.log(prior / (1 - prior))
    mean, square, step = np.zeros_like(weight), np.zeros_like(weight), 0
    for _ in range(EPOCHS):
        for rows in zip(*(np.array_split(rng.permutation(len(t)), STEPS) for t in tables), strict=True):
            step += 1
            x_toxic, x_open = (t[r] for t, r in zip(tables, rows, strict=True))
            if not len(x_toxic) or not len(x_open):
                continue
            p_toxic, p_open = _chance(x_toxic @ weight), _chance(x_open @ weight)
            as_clean = -np.log1p(-np.minimum(p_open, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(p_toxic, 1 - 1e-9)).mean()
            if as_clean >= 0:
                slope = p_open @ x_open / len(p_open) - prior * x_toxic.mean(axis=0)
            else:  # the model knows its positives by heart: take that part of the risk back up
                slope = prior * p_toxic @ x_toxic / len(p_toxic) - p_open @ x_open / len(p_open)
            slope[:-1] += DECAY * weight[:-1]
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            weight -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
    every = np.zeros(FEATURES)
    every[features] = weight[:-1]
    return every, float(weight[-1])


def _feature_lists(docs: DataFrame) -> list[np.ndarray]:
    def start():
        def compute(batch: pa.RecordBatch) -> list:
            out = []
            for texts in text_slices(batch.column("text")):
                row, feature = _features(texts)
                out.extend(np.split(feature.astype(np.int32), np.searchsorted(row, np.arange(1, len(texts)))))
            return [out]

        return compute

    rows = add_columns(docs.select("text"), "features array<int>", start).select("features").toArrow()
    return [f.values.to_numpy() for f in rows["features"] if len(f)]


def toxicity_scores(docs: DataFrame, toxic: DataFrame, unlabelled: DataFrame, prior: float) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1, higher where toxicity is likelier.

    ``toxic`` and ``unlabelled`` hold texts to learn from; at most about
    ``TOXIC`` and ``UNLABELLED`` of them are used.  Without any toxic text every
    score is ``prior``.  A null or wordless text gets the score of no evidence.
    """
    positive = _feature_lists(sampled(toxic, TOXIC))
    weight, bias = np.zeros(FEATURES), float(np.log(prior / (1 - prior)))
    if positive:
        weight, bias = fit(positive, _feature_lists(sampled(unlabelled, UNLABELLED)), prior)
    weight = weight.astype(np.float32)

    def start():
        def compute(batch: pa.RecordBatch) -> list:
            scores = [np.empty(0)]
            for texts in text_slices(batch.column("text")):
                row, feature = _features(texts)
                scores.append(_chance(np.bincount(row, weight[feature], len(texts)) + bias))
            return [pa.array(np.concatenate(scores))]

        return compute

    return add_columns(docs, "score double", start)


def labelled_toxicity(docs: DataFrame, labels: DataFrame, learn: F.Column) -> DataFrame:
    """``docs`` with a toxicity ``score`` learned from the ``toxic`` labels of the rows where ``learn`` holds.

    A document is confirmed toxic if any of its labels says so.  The prior is the
    share of toxic ones among labelled documents.
    """
    marks = labels.filter(learn).filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = marks.agg(F.avg("toxic")).first()[0]
    texts = docs.select("doc_id", "text").filter(learn)
    # about TOXIC ids at most, so they go to the texts and not the other way round
    confirmed = sampled(marks.filter("toxic = 1").select("doc_id"), TOXIC)
    toxic = texts.join(F.broadcast(confirmed), "doc_id", "left_semi")
    return toxicity_scores(docs, toxic, texts, min(max(share or 0.01, 0.001), 0.5))
