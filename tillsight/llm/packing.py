"""Documents packed into as few token sequences of a fixed size as possible.

How full sequences can get depends only on how many pieces there are of each
length, and there are no more lengths than tokens in a sequence.  The plan is
therefore made from that histogram: a configuration linear program, whose
columns are ways to fill a sequence.  Multiplicative weights on the lengths
solve it, each column priced by a knapsack; its solution is rounded down and the
rest is filled best fit first.  The pieces then find their places side by side.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.batches import add_columns, text_slices
from tillsight.llm.stored import stored
from tillsight.llm.vocabulary import special_strings, vocabulary_file, worker_lexicon, worker_memory
from tillsight.llm.words import WHITE_SPACE, Words

#: Columns that the linear program takes, and the part of its tightest length that each covers.
COLUMNS, STEP = 400, 0.1
#: Pieces of one length that are numbered by one task, about.
NUMBERED = 1 << 17

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long,ids:array<int>>>"


def _cut(tokens: np.ndarray, stop: np.ndarray, size: int, with_ids: bool) -> pa.ListArray:
    """Pieces of each document's tokens, which end at ``stop``."""
    length = np.diff(stop, prepend=0)
    count = -(-length // size)
    edge = np.concatenate([[0], np.cumsum(count)])
    turn = np.arange(edge[-1]) - np.repeat(edge[:-1], count)
    start = np.repeat(stop - length, count) + turn * size
    sizes = np.minimum(size, np.repeat(stop, count) - start)
    crc = [zlib.crc32(tokens[a:b]) for a, b in zip(start.tolist(), (start + sizes).tolist(), strict=True)]
    ids = (pa.ListArray.from_arrays(pa.array(np.append(start, len(tokens)).astype(np.int32)), pa.array(tokens.view(np.int32)))
           if with_ids else pa.nulls(len(turn), pa.list_(pa.int32())))
    fields = [pa.array(turn.astype(np.int32)), pa.array(turn * size), pa.array(sizes), pa.array(crc, pa.int64()), ids]
    pieces = pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids_crc32", "ids"])
    return pa.ListArray.from_arrays(pa.array(edge.astype(np.int32)), pieces)


def token_pieces(docs: DataFrame, size: int = 2048, vocabulary: str = "word_bpe_49k.json",
                 folder: str | None = None, with_ids: bool = False, end: int = 0) -> DataFrame:
    """The tokens of each text and an ``end`` token, in pieces of at most ``size``.

    Returns the other columns of ``docs`` with ``piece`` (from 0), ``start`` (tokens
    before it), ``length``, ``ids_crc32`` and, if asked for, ``ids``.  A null text is
    an empty one, which still has its end token.  The vocabulary must be one that
    drops white space and upper case, so that words can be encoded apart.
    """

    def start():
        path = vocabulary_file(vocabulary, folder)
        lexicon, specials = worker_lexicon(path), worker_memory((path, "special"), lambda: special_strings(path))

        def compute(batch: pa.RecordBatch) -> list:
            out = [_cut(np.empty(0, "<u4"), np.empty(0, np.int64), size, with_ids)]
            for texts in text_slices(batch.column("text")):
                # special tokens inside texts hold marks, and only count as they are spelled
                plain = not any(s.lower() in texts.data.tobytes().lower() for s in specials)
                words = Words(texts, WHITE_SPACE, lower=plain, marks_apart=plain)
                places = lexicon.find(words.code, words.data, words.start, words.stop)
                stop = np.concatenate([[0], np.cumsum(lexicon.sizes(places))])[words.first[1:]]
                out.append(_cut(np.insert(lexicon.tokens(places).astype("<u4"), stop, end), stop + np.arange(1, len(stop) + 1), size, with_ids))
            return [pa.concat_arrays(out)]

        return compute

    pieces = add_columns(docs, f"pieces {PIECES}", start).drop("text")
    pieces = pieces.select(*(c for c in pieces.columns if c not in ("pieces", "piece", "start", "length", "ids_crc32", "ids")),
                           F.inline("pieces"))
    return pieces if with_ids else pieces.drop("ids")


def _fullest(value: np.ndarray, size: int) -> np.ndarray:
    """How many pieces of each length fill a sequence with the highest total value: a knapsack."""
    best, taken = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        total = value[1:room + 1] + best[room - 1::-1]
        length = int(total.argmax())
        if total[length] > best[room - 1]:
            best[room], taken[room] = total[length], length + 1
        else:
            best[room] = best[room - 1]
    column, room = np.zeros(size + 1, np.int64), size
    while room:
        column[taken[room]] += taken[room] > 0
        room -= max(1, int(taken[room]))
    return column


def _fractional(counts: np.ndarray, size: int) -> list[tuple[np.ndarray, float]]:
    """Columns of the configuration linear program and how often to use each, by multiplicative weights."""
    have = counts > 0
    covered = np.zeros(size + 1)
    columns: dict[bytes, list] = {}
    for _ in range(COLUMNS):
        value = np.full(size + 1, -np.inf)
        value[have] = np.exp(-(covered[have] - covered[have].min()) / STEP) / counts[have]
        column = _fullest(value, size)
        used = column > 0
        amount = STEP * (counts[used] / column[used]).min()
        covered[used] += amount * column[used] / counts[used]
        columns.setdefault(column.tobytes(), [column, 0.0])[1] += amount
    return [(c, amount / covered[have].max()) for c, amount in columns.values()]


def packing_plan(counts: np.ndarray, size: int) -> list[tuple[np.ndarray, int]]:
    """Fillings of a sequence and how many sequences get each; together they use up ``counts`` exactly.

    ``counts`` and each filling hold a number of pieces for every length from 0 to ``size``.
    """
    left, plan = counts.copy(), []
    for column, amount in sorted(_fractional(counts, size), key=lambda c: -c[1]) if counts.any() else []:
        times = min(int(amount), int((left[column > 0] // column[column > 0]).min()))
        if times:
            plan.append((column, times))
            left -= times * column
    while left.any():
        column, room = np.zeros_like(left), size
        while room and (fitting := np.flatnonzero(left[:room + 1] > column[:room + 1])).size:
            length = int(fitting[-1])
            column[length] += (more := min(room // length, int(left[length] - column[length])))
            room -= more * length
        times = int((left[column > 0] // column[column > 0]).min())
        plan.append((column, times))
        left -= times * column
    return plan


def packed(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """``pieces`` (stored, with ``length``) with ``sequence_id`` and the ``offset`` of each in its sequence.

    Every piece gets a place, whatever its other columns hold; sequences have no
    gaps and at most ``size`` tokens.
    """
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places, sequences, taken = [], 0, np.zeros(size + 1, np.int64)
    for column, times in packing_plan(counts, size):
        offset = 0
        for length in np.flatnonzero(column).tolist():
            each = int(column[length])
            places.append((length << 44 | int(taken[length]), sequences, each, offset))
            taken[length] += times * each
            offset += each * length
        sequences += times
    places = np.array(sorted(places), np.int64).reshape(-1, 4)

    groups = max(1, int(counts.max()) // NUMBERED)
    own = pieces.columns
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*own), F.lit(groups)))
    before = (dealt.groupBy("length", "_group").count()
              .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count"))
              .drop("count"))
    within = Window.partitionBy("length", "_group").orderBy(*own)
    numbered = (dealt.withColumn("_number", F.row_number().over(within) - 1).join(before, ["length", "_group"])
                .withColumn("_number", F.col("_number") + F.col("_before")).drop("_group", "_before"))

    def start():
        def compute(batch: pa.RecordBatch) -> list:
            length, number = batch.column("length").to_numpy(), batch.column("_number").to_numpy()
            key = length << 44 | number
            place = places[np.searchsorted(places[:, 0], key, "right") - 1]
            turn, spot = np.divmod(key - place[:, 0], place[:, 2])
            return [pa.array(place[:, 1] + turn), pa.array(place[:, 3] + spot * length)]

        return compute

    return add_columns(numbered, "sequence_id long, offset long", start).drop("_number")


def pack_documents(docs: DataFrame, size: int = 2048, vocabulary: str = "word_bpe_49k.json",
                   folder: str | None = None, with_ids: bool = False) -> DataFrame:
    """Every piece of every document, as :func:`token_pieces` returns them, with its place in a sequence.

    Token ids are only joined to their places at the end, so that the steps that
    find the places move a few numbers for each piece.
    """
    pieces = token_pieces(docs, size, vocabulary, folder, with_ids)
    if not with_ids:
        return packed(stored(pieces, "pieces"), size)
    pieces = stored(pieces.withColumn("_at", F.monotonically_increasing_id()), "pieces")
    return packed(pieces.drop("ids"), size).join(pieces.select("_at", "ids"), "_at").drop("_at")
