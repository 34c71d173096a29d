"""Log-likelihoods of whole documents under a gated recurrent language model.

The recurrent unit reads a document word by word and keeps its state from one
window to the next, so every word is predicted from all before it.  Its output is
factored: first a class of words, then a word of that class.  A sample starts the
model off; the tasks then read the whole corpus, each its own share, and the mean of
what they have learned is the model.  Words beyond its
vocabulary share one symbol there, and take their part of it by how often the
whole corpus has them; those counts are made, joined and summed by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import add_columns, text_slices
from tillsight.llm.gated import Adam, Runner, backward, forward, new_unit
from tillsight.llm.samples import sampled
from tillsight.llm.stored import stored
from tillsight.llm.words import WHITE_SPACE, Words

#: Word classes and words of each; the first two symbols are a document's end and any other word.
CLASSES, EACH = 64, 64
END, OTHER = 0, 1
#: Most frequent words whose counts every task gets; those of all others are joined.
COMMON = 100_000
SIZE, WINDOW = 16, 32
#: About how many documents start the recurrent model off, side by side, and for how many windows.
FITTED, SIDE, STEPS, RATE = 2_000, 64, 900, 0.01
#: How many rows every task then reads on in side by side, and how fast it learns there.
ABREAST, SLOWER = 128, 0.3
#: Weights in a row when tasks' models are averaged, and how many models one task averages at once, about.
BLOCK, MODELS = 4096, 1_000
#: Distinct words that a counting task holds before it passes them on.
HELD = 2_000_000


def word_counts(docs: DataFrame) -> DataFrame:
    """``code`` and ``count`` of every distinct lower-cased word of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.empty(0, np.uint64), np.empty(0, np.int64)

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)], ["code", "count"])

        parts, waiting = [(codes, counts)], 0
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                parts.append(np.unique(Words(texts, WHITE_SPACE).code, return_counts=True))
                waiting += len(parts[-1][0])
                if waiting > HELD // 2:
                    codes, counts = _merged(parts)
                    parts, waiting = [(codes, counts)], 0
                    if len(codes) > HELD:
                        yield out()
                        codes, counts = codes[:0], counts[:0]
                        parts = [(codes, counts)]
        codes, counts = _merged(parts)
        yield out()

    return docs.select("text").mapInArrow(count, "code long, count long").groupBy("code").agg(F.sum("count").alias("count"))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, turn = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(turn, np.concatenate([p[1] for p in parts]), len(codes)).astype(np.int64)


def _grouped(classes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Places of each class that occurs."""
    order = np.argsort(classes, kind="stable")
    first = np.searchsorted(classes[order], np.arange(CLASSES + 1))
    return ((c, order[a:b]) for c, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)) if a < b)


def _chances(score: np.ndarray) -> np.ndarray:
    chance = np.exp(score - score.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def _slopes(top: dict[str, np.ndarray], states: np.ndarray, target: np.ndarray) -> tuple[dict, np.ndarray]:
    """Gradients of the mean log loss by the output weights and by each state."""
    rows, (group, member) = np.arange(len(target)), np.divmod(target, EACH)
    chance = _chances(states @ top["class"] + top["class_bias"])
    chance[rows, group] -= 1
    slopes = {k: np.zeros_like(w) for k, w in top.items()}
    slopes["class"], slopes["class_bias"] = states.T @ chance, chance.sum(axis=0)
    by_state = chance @ top["class"].T
    for c, at in _grouped(group):
        chance = _chances(states[at] @ top["word"][c] + top["word_bias"][c])
        chance[np.arange(len(at)), member[at]] -= 1
        slopes["word"][c], slopes["word_bias"][c] = states[at].T @ chance, chance.sum(axis=0)
        by_state[at] += chance @ top["word"][c].T
    return {k: s / len(target) for k, s in slopes.items()}, by_state / len(target)


def _learn(model: dict[str, dict], optimizers: list[Adam], window: np.ndarray, state: np.ndarray, rate: float) -> np.ndarray:
    """One step of gradient descent on rows of consecutive symbols; returns the states after them."""
    before, target = window[:, :-1], window[:, 1:]
    states, past = forward(model["unit"], before, state)
    slopes, by_state = _slopes(model["top"], states.reshape(-1, SIZE), target.T.ravel())
    optimizers[0].step(backward(model["unit"], before, past, by_state.reshape(states.shape)), rate)
    optimizers[1].step(slopes, rate)
    return states[-1]


def fit(documents: list[np.ndarray], frequency: np.ndarray) -> dict[str, dict]:
    """A model fitted on documents' symbols, each with its end; ``frequency`` starts its output off."""
    rng = np.random.default_rng(3)
    unit = new_unit(CLASSES * EACH, SIZE, rng)
    share = np.log((frequency + 0.5).reshape(CLASSES, EACH)).astype(np.float32)
    top = {"class": np.zeros((SIZE, CLASSES), np.float32), "class_bias": np.log(np.exp(share).sum(axis=1)),
           "word": np.zeros((CLASSES, SIZE, EACH), np.float32), "word_bias": share}
    model, optimizers = {"unit": unit, "top": top}, [Adam(unit, RATE), Adam(top, RATE)]
    stream = np.concatenate([documents[i] for i in rng.permutation(len(documents))]) if documents else np.empty(0, np.int64)
    length = len(stream) // SIDE
    if length <= WINDOW:
        return model
    stream = stream[:length * SIDE].reshape(SIDE, length)
    state, at = np.zeros((SIDE, SIZE), np.float32), 0
    for step in range(STEPS):
        if at + WINDOW >= length:
            state, at = np.zeros_like(state), 0
        state = _learn(model, optimizers, stream[:, at:at + WINDOW + 1], state, 1 - step / STEPS)
        at += WINDOW
    return model


def read_on(model: dict[str, dict], docs: DataFrame, known: np.ndarray, symbol: np.ndarray) -> dict[str, dict]:
    """``model`` after all of ``docs``: each task reads its part, and their weights are averaged by symbols read."""
    names = [(part, name) for part in ("unit", "top") for name in model[part]]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {part: {k: w.copy() for k, w in weights.items()} for part, weights in model.items()}
        optimizers, seen, steps = [Adam(own["unit"], SLOWER * RATE), Adam(own["top"], SLOWER * RATE)], 0, 0
        waiting = np.empty(0, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = Words(texts, WHITE_SPACE)
                stream = np.insert(_symbols(words.code, known, symbol), words.first[1:], END)
                waiting = np.concatenate([waiting, stream])
                length = len(waiting) // ABREAST
                if length <= 8 * WINDOW:
                    continue
                rows, waiting = waiting[:length * ABREAST].reshape(ABREAST, length), waiting[length * ABREAST:]
                state = np.zeros((ABREAST, SIZE), np.float32)
                for at in range(0, length - 1, WINDOW):
                    steps += 1
                    state = _learn(own, optimizers, rows[:, at:at + WINDOW + 1], state, min(1.0, steps / 20))
                seen += rows.size
        if seen:
            flat = np.concatenate([own[part][name].ravel() for part, name in names])
            blocks = [flat[at:at + BLOCK] for at in range(0, len(flat), BLOCK)]
            n = len(blocks)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(n), pa.int32()), pa.array(np.full(n, seen)), pa.array(blocks, pa.list_(pa.float32()))],
                                             ["block", "seen", "weights"])

    def mean(key: tuple, table: pa.Table) -> pa.Table:
        seen = table["seen"].to_numpy()
        weights = np.average(np.stack([w.values.to_numpy() for w in table["weights"]]), axis=0, weights=seen)
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "seen": [int(seen.sum())],
                         "weights": pa.array([weights.astype(np.float32)], pa.list_(pa.float32()))})

    schema = "block int, seen long, weights array<float>"
    parts = docs.select("text").mapInArrow(read, schema).withColumn("_group", F.spark_partition_id() / F.lit(MODELS))
    parts = parts.withColumn("_group", F.col("_group").cast("int")).groupBy("block", "_group").applyInArrow(mean, schema)
    rows = parts.groupBy("block").applyInArrow(mean, schema).orderBy("block").select("weights").toArrow()["weights"]
    if not len(rows):
        return model
    flat, at, read_model = np.concatenate([r.values.to_numpy() for r in rows]), 0, {"unit": {}, "top": {}}
    for part, name in names:
        old = model[part][name]
        read_model[part][name] = np.ascontiguousarray(flat[at:at + old.size].reshape(old.shape))
        at += old.size
    return read_model


def _log_chances(top: dict[str, np.ndarray], states: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each target after its state."""
    group, member = np.divmod(target, EACH)
    score = states @ top["class"] + top["class_bias"]
    out = score[np.arange(len(target)), group] - np.log(np.exp(score).sum(axis=1))
    for c, at in _grouped(group):
        score = states[at] @ top["word"][c] + top["word_bias"][c]
        out[at] += score[np.arange(len(at)), member[at]] - np.log(np.exp(score).sum(axis=1))
    return out


def log_likelihoods(model: dict[str, dict], symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log-likelihood of each document ``symbols[first[i]:first[i + 1]]`` and its end.

    Documents are read side by side, the longest first, each until it ends.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    size, begin = size[order], first[:-1][order]
    runner, total = Runner(model["unit"]), np.zeros(len(order))
    state, now = np.zeros((len(order), SIZE), np.float32), np.full(len(order), END)
    symbols = np.append(symbols, END)
    states, targets, waiting = [], [], 0
    for t in range(int(size[0]) + 1 if len(size) else 0):
        open_ = int(np.searchsorted(-size, -t, "right"))
        state = runner.step(now[:open_], state[:open_])
        now = np.where(size[:open_] > t, symbols[np.minimum(begin[:open_] + t, len(symbols) - 1)], END)
        states.append(state)
        targets.append(now)
        waiting += open_
        if waiting > 1 << 16 or t == size[0]:
            found = _log_chances(model["top"], np.concatenate(states), np.concatenate(targets))
            at = 0
            for part in targets:
                total[:len(part)] += found[at:at + len(part)]
                at += len(part)
            states, targets, waiting = [], [], 0
    out = np.empty(len(order))
    out[order] = total
    return out


def _symbols(codes: np.ndarray, known: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Symbols of word codes; ``known`` is sorted."""
    if not len(known):
        return np.full(len(codes), OTHER)
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    return np.where(known[at] == codes, symbol[at], OTHER)


def _documents(docs: DataFrame, known: np.ndarray, symbol: np.ndarray) -> list[np.ndarray]:
    def start():
        def compute(batch: pa.RecordBatch) -> list:
            out = []
            for texts in text_slices(batch.column("text")):
                words = Words(texts, WHITE_SPACE)
                out.extend(np.split(_symbols(words.code, known, symbol).astype(np.int32), words.first[1:-1]))
            return [out]

        return compute

    found = add_columns(docs.select("text"), "symbols array<int>", start).select("symbols").toArrow()["symbols"]
    return [np.append(s.values.to_numpy(), END) for s in found]


def document_scores(docs: DataFrame, learn: F.Column) -> DataFrame:
    """``docs`` without its text, with the log10-likelihood of each text.

    Rows where ``learn`` holds are learned from; all are scored.  Words are
    lower-cased, and every text has one end besides, also an empty or null one.

    ``n_tokens``, ``n_known`` (those that learning rows have), ``train_tokens`` (all
    tokens of those rows), ``base_score`` (each token by its count plus one) and
    ``score`` (the recurrent model).
    """
    texts = docs.filter(learn)
    counts = stored(word_counts(texts), "word-counts")
    row = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    ends = texts.count()
    tokens, distinct = row[0] + ends, row[1] + (ends > 0)
    common = counts.orderBy(F.desc("count"), "code").limit(COMMON).toArrow()
    codes, often = common["code"].to_numpy().view(np.uint64), common["count"].to_numpy()
    vocabulary = CLASSES * EACH - 2
    # what words outside the vocabulary share: their counts plus one each, and one for any unseen word
    rest = float(row[0] - often[:vocabulary].sum() + row[1] - len(often[:vocabulary]) + 1)
    frequency = np.zeros(CLASSES * EACH)
    frequency[:2 + len(often[:vocabulary])] = [ends, rest, *often[:vocabulary]]
    order = np.argsort(codes)
    codes, often = codes[order], often[order]
    symbol = np.where(order < vocabulary, order + 2, OTHER)
    in_model = symbol != OTHER
    known = codes[in_model], symbol[in_model]
    model = fit(_documents(sampled(texts, FITTED), *known), frequency)
    model = read_on(model, texts, *known)
    base = float(np.log10(tokens + distinct + 1))

    def start():
        share = np.log10(often + 1.0)

        def compute(batch: pa.RecordBatch) -> list:
            parts, out = [], [[] for _ in range(4)]
            for texts in text_slices(batch.column("text")):
                words, n = Words(texts, WHITE_SPACE), len(texts)
                at = np.minimum(np.searchsorted(codes, words.code), max(len(codes) - 1, 0))
                found = codes[at] == words.code if len(codes) else np.zeros(len(at), bool)
                symbols = np.full(len(at), OTHER)
                symbols[found] = symbol[at[found]]
                parts.append((symbols, words.count))
                value = share[at[found]]
                out[0].append(np.bincount(words.row[found], minlength=n))
                out[1].append(np.bincount(words.row[found], value, n))
                other = symbols[found] == OTHER
                out[2].append(np.bincount(words.row[found][other], value[other], n) - np.log10(rest) * np.bincount(words.row[symbols == OTHER], minlength=n))
                rare = words.code[~found].view(np.int64)
                edges = np.concatenate([[0], np.cumsum(np.bincount(words.row[~found], minlength=n))])
                out[3].append(pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(rare)))
            if not parts:
                return [[], [], [], [], []]
            size = np.concatenate([p[1] for p in parts])
            likelihood = log_likelihoods(model, np.concatenate([p[0] for p in parts]), np.concatenate([[0], np.cumsum(size)]))
            known, value, shared = (np.concatenate(o) for o in out[:3])
            return [pa.array(size + 1), pa.array(known + (ends > 0)), pa.array(value + np.log10(ends + 1)),
                    pa.array(likelihood / np.log(10) + shared), pa.concat_arrays(out[3])]

        return compute

    added = "n_tokens long, n_known long, base_score double, score double, rare array<long>"
    scored = stored(add_columns(docs, added, start).drop("text").withColumn("_row", F.monotonically_increasing_id()), "scored")
    rare = (scored.select("_row", F.explode("rare").alias("code")).groupBy("_row", "code").agg(F.count("*").alias("_n"))
            .join(counts, "code").groupBy("_row")
            .agg(F.sum("_n").alias("_known"), F.sum(F.col("_n") * F.log10(F.col("count") + 1)).alias("_value")))
    known, value = F.coalesce("_known", F.lit(0)), F.coalesce("_value", F.lit(0.0))
    return (scored.drop("rare").join(rare, "_row", "left")
            .withColumn("n_known", F.col("n_known") + known).withColumn("train_tokens", F.lit(tokens).cast("long"))
            .withColumn("base_score", F.col("base_score") + value - F.col("n_tokens") * base)
            .withColumn("score", F.col("score") + value).drop("_row", "_known", "_value"))
