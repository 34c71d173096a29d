"""Languages of documents, read byte by byte in both directions.

Two gated recurrent units run over a text, one from each end.  At every byte the
two states give a probability for each language, learned with the document's
language as the label of all its bytes; a document's probabilities are the mean
over its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import Texts, add_columns, text_slices
from tillsight.llm.gated import Adam, Runner, backward, forward, new_unit

#: Bytes that are read together; each window starts from an empty state.
WINDOW = 128
#: Windows that are read side by side, and numbers held for them, which bounds the memory for long texts and many languages.
ABREAST, HELD = 4096, 1 << 24
SIZE = 8
#: About how many documents of a language a model is fitted on, how many of all languages, and characters of each.
FITTED, TOTAL, PART = 400, 80_000, 2_000
STEPS, TOGETHER, RATE = 300, 96, 0.02
UNKNOWN = "und"
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def _windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of consecutive windows (spaces behind a text's end), their text, and their number of bytes."""
    size = np.diff(texts.offsets)
    pieces = -(-size // WINDOW)
    row = np.repeat(np.arange(len(texts)), pieces)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = texts.offsets[row] + turn * WINDOW
    length = np.minimum(WINDOW, texts.offsets[row + 1] - start)
    data = np.concatenate([_FOLD[texts.data], np.full(WINDOW, 32, np.uint8)])
    table = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[start]
    return np.where(np.arange(WINDOW) < length[:, None], table, np.uint8(32)), row, length


def fit(texts: list[str], labels: np.ndarray, languages: int) -> dict[str, dict | np.ndarray]:
    """A model of ``languages`` languages from texts and their language numbers."""
    rng = np.random.default_rng(5)
    table, row, length = _windows(next(text_slices(pa.array(texts), 1 << 40)))
    table, label = table[length > WINDOW // 4], labels[row][length > WINDOW // 4]
    if not len(table):
        table, label = _windows(next(text_slices(pa.array(texts), 1 << 40)))[0], labels[row]
    by_label = [np.flatnonzero(label == k) for k in range(languages)]
    by_label = [rows for rows in by_label if len(rows)]
    units = [new_unit(256, SIZE, rng) for _ in range(2)]
    top = {"out": np.zeros((2 * SIZE, languages), np.float32), "bias": np.zeros(languages, np.float32)}
    optimizers = [Adam(w, RATE) for w in (*units, top)]
    steps = STEPS * -(-len(by_label) // TOGETHER) if len(by_label) > 1 else 0
    for step in range(steps):
        picked = np.array([rng.choice(by_label[(step * TOGETHER + i) % len(by_label)]) for i in range(TOGETHER)])
        bytes_ = table[picked]
        empty = np.zeros((len(picked), SIZE), np.float32)
        ahead, past_ahead = forward(units[0], bytes_, empty)
        back, past_back = forward(units[1], bytes_[:, ::-1], empty)
        both = np.concatenate([ahead, back[::-1]], axis=2)
        score = both @ top["out"] + top["bias"]
        chance = np.exp(score - score.max(axis=2, keepdims=True))
        chance /= chance.sum(axis=2, keepdims=True)
        chance[:, np.arange(len(picked)), label[picked]] -= 1
        chance /= chance.shape[0] * chance.shape[1]
        slope = chance @ top["out"].T
        slopes = (backward(units[0], bytes_, past_ahead, slope[:, :, :SIZE]),
                  backward(units[1], bytes_[:, ::-1], past_back, slope[::-1, :, SIZE:]),
                  {"out": np.tensordot(both, chance, ([0, 1], [0, 1])), "bias": chance.sum(axis=(0, 1))})
        for optimizer, found in zip(optimizers, slopes, strict=True):
            optimizer.step(found, 1 - step / steps)
    return {"ahead": units[0], "back": units[1], **top}


def probabilities(texts: Texts, model: dict) -> np.ndarray:
    """Mean over each text's bytes of the probability of each language; zeros for an empty text."""
    table, row, length = _windows(texts)
    abreast = max(1, min(ABREAST, HELD // (WINDOW * len(model["bias"]))))
    total = np.concatenate([_window_sums(table[at:at + abreast], length[at:at + abreast], model)
                            for at in range(0, max(len(row), 1), abreast)])
    pooled = np.stack([np.bincount(row, column, len(texts)) for column in total.T], axis=1)
    return pooled / np.maximum(np.diff(texts.offsets), 1)[:, None]


def _window_sums(table: np.ndarray, length: np.ndarray, model: dict) -> np.ndarray:
    """Sum over each window's bytes of the probability of each language."""
    columns = np.ascontiguousarray(table.T)
    languages = len(model["bias"])
    scores = np.empty((WINDOW, len(table), languages), np.float32)
    state, runner = np.zeros((len(table), SIZE), np.float32), Runner(model["ahead"])
    for t in range(WINDOW):
        state = runner.step(columns[t], state)
        scores[t] = state @ model["out"][:SIZE]
    state, runner = np.zeros_like(state), Runner(model["back"])
    total = np.zeros((len(table), languages), np.float32)
    for t in range(WINDOW - 1, -1, -1):
        state = runner.step(columns[t], state)
        chance = np.exp(scores[t] + state @ model["out"][SIZE:] + model["bias"])
        chance *= ((length > t) / (chance @ np.ones(languages, np.float32)))[:, None]
        total += chance
    return total


def language_predictions(docs: DataFrame, examples: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability, ``score``.

    ``examples`` has ``text`` and ``lang`` to learn from.  A model knows all its
    languages, each from a part of about ``FITTED`` documents (fewer where there are
    over ``TOTAL / FITTED`` languages).  Columns of ``docs`` named like the new ones
    are replaced.
    A null text, one without any letter, and every text where there are no
    examples get ``und`` with score 0.
    """
    examples = examples.select(F.col("text").alias("_text"), F.col("lang").alias("_lang")).filter("_text is not null and _lang is not null and _text <> ''")
    known = sorted(examples.groupBy("_lang").count().collect())
    names = [r["_lang"] for r in known]
    model = None
    if known:
        each = min(FITTED, max(1, TOTAL // len(known)))
        shares = docs.sparkSession.createDataFrame([(r["_lang"], each / r["count"]) for r in known], "_lang string, _share double")
        # by row, so that of a text with many copies only its share comes; the part lies anywhere in the text
        dealt = F.pmod(F.xxhash64("_text", F.monotonically_increasing_id()), F.lit(1 << 30))
        begin = 1 + F.pmod(F.xxhash64("_text"), F.greatest(F.char_length("_text") - PART, F.lit(1)))
        rows = (examples.withColumn("_dealt", dealt / (1 << 30)).join(F.broadcast(shares), "_lang").filter("_dealt < _share")
                .select(F.substring("_text", begin, F.lit(PART)).alias("_text"), "_lang").collect())
        number = {name: i for i, name in enumerate(names)}
        model = fit([r["_text"] for r in rows], np.array([number[r["_lang"]] for r in rows]), len(names)) if rows else None

    def start():
        def compute(batch: pa.RecordBatch) -> list:
            best, score = [], [np.empty(0)]
            for texts in text_slices(batch.column(text)):
                if model is None:
                    best.extend([0] * len(texts))
                    score.append(np.zeros(len(texts)))
                    continue
                chance = probabilities(texts, model)
                best.extend(chance.argmax(axis=1).tolist())
                score.append(np.minimum(chance.max(axis=1), 1))
            return [[names[i] if names else UNKNOWN for i in best], pa.array(np.concatenate(score))]

        return compute

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(model is not None)
    return (add_columns(docs, "lang_pred string, score double", start)
            .withColumn("lang_pred", F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN))
            .withColumn("score", F.when(lettered, F.col("score")).otherwise(0.0)))
