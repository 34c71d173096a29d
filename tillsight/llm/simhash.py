"""Groups of near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents link when theirs differ in at most
``max_bits``.  Of ``max_bits + 2`` groups of bits, any linked pair agrees on two
at least, so fingerprints are dealt out once for every two groups and only
compared with those that agree there.  The comparison is a pivot table: the
distances of each fingerprint to fixed reference fingerprints.  Two
fingerprints' distances to the same reference can differ by no more than the
fingerprints do, so a pair with a larger difference anywhere is discarded and
the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import add_columns
from tillsight.llm.components import connected_components
from tillsight.llm.stored import stored

PIVOTS = 16
#: Fingerprints of one comparison; larger buckets are compared piece by piece.
PIECE = 1 << 14
#: Up to this size a bucket's pairs are compared together with those of all other buckets.
SMALL = 16
_SHINGLES = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """Signed SimHash of a text's lower-cased word shingles; 0 without words."""
    from itertools import repeat

    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    plain = b" ".join(words)
    stop = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    start = np.concatenate([[0], stop[:-1] + 1])
    stop = stop[min(shingle, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(stop), _SHINGLES):
        spans = map(slice, start[at:at + _SHINGLES].tolist(), stop[at:at + _SHINGLES].tolist())
        codes = np.fromiter(map(xxh64_intdigest, map(plain.__getitem__, spans), repeat(42)), ">u8")
        ones += np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(stop)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text") -> DataFrame:
    """``docs`` without its text, with a ``fingerprint`` for each row."""

    def start():
        def compute(batch: pa.RecordBatch) -> list:
            return [[fingerprint(t.as_py() or b"", shingle) for t in batch.column(text).cast(pa.large_binary())]]

        return compute

    return add_columns(docs, "fingerprint long", start).drop(text)


def _near(codes: np.ndarray, table: np.ndarray, a, b, max_bits: int) -> np.ndarray:
    """Which pairs of rows ``a`` and ``b`` link: first by the pivot table, then by their bits."""
    passed = np.abs(table[a] - table[b]).max(axis=-1) <= max_bits
    return passed & (np.bitwise_count(codes[a] ^ codes[b]) <= max_bits)


def _spread(codes: np.ndarray, table: np.ndarray, rows: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect whatever is connected among ``rows``, found by spreading from row to row.

    A row that has been reached is not compared again, so a dense group costs
    little more than its size.
    """
    while len(rows):
        reached, rows = [rows[0]], rows[1:]
        while reached and len(rows):
            row = reached.pop()
            near = _near(codes, table, row, rows, max_bits)
            if near.any():
                yield row, rows[near]
                reached.extend(rows[near])
                rows = rows[~near]


def _links(group: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked fingerprints among rows of the same ``group``, which are adjacent."""
    pivots = np.random.default_rng(7).integers(0, 1 << 64, PIVOTS, np.uint64, endpoint=False)
    table = np.bitwise_count(codes[:, None] ^ pivots).astype(np.int8)
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    size = np.diff(np.append(first, len(group)))
    left, right = [], []
    small = np.flatnonzero(np.repeat(size <= SMALL, size))
    for step in range(1, SMALL):
        small = small[small + step < len(group)]
        small = small[group[small] == group[small + step]]
        if not len(small):
            break
        near = small[_near(codes, table, small, small + step, max_bits)]
        left.append(near)
        right.append(near + step)
    for at in np.flatnonzero(size > SMALL):
        for row, others in _spread(codes, table, np.arange(first[at], first[at] + size[at]), max_bits):
            left.append(np.full(len(others), row))
            right.append(others)
    if not left:
        return codes[:0], codes[:0]
    return codes[np.concatenate(left)], codes[np.concatenate(right)]


def near_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct ``fingerprint`` values at most ``max_bits`` apart."""
    groups = np.array_split(np.arange(64), max_bits + 2)
    masks = [sum(1 << int(b) for g in pair for b in g) for pair in combinations(groups, 2)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = distinct.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)))).alias("bucket")).select("fingerprint", "bucket.*")
    large = dealt.groupBy("mask", "bits").count().filter(F.col("count") > PIECE)
    pieces = F.coalesce(F.ceil(F.col("count") / PIECE), F.lit(1))
    piece = F.pmod(F.xxhash64("fingerprint"), pieces)
    dealt = (dealt.join(large, ["mask", "bits"], "left").select("mask", "bits", "fingerprint", piece.alias("piece"),
                                                              F.explode(F.sequence(F.lit(0), pieces - 1)).alias("with"))
             .select(F.xxhash64("mask", "bits", F.least("piece", "with"), F.greatest("piece", "with")).alias("group"),
                     "fingerprint"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, codes = np.empty(0, np.int64), np.empty(0, np.uint64)

        def found(n: int) -> pa.RecordBatch:
            a, b = _links(group[:n], codes[:n], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            group = np.concatenate([group, batch.column("group").to_numpy()])
            codes = np.concatenate([codes, batch.column("fingerprint").to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if whole:
                yield found(whole)
                group, codes = group[whole:], codes[whole:]
        if len(group):
            yield found(len(group))

    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Each document's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest doc_id reachable over links, the document
    itself included.  Equal fingerprints are compared once, so copies cost
    nothing.  Every row gives a row, repeated ones too.  A null or wordless text
    has fingerprint zero and links like any other; rows without doc_id count for
    links but never name a component.
    """
    prints = stored(fingerprints(docs.select("doc_id", "text"), shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    roots = connected_components(near_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
    return (prints.join(named.select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
