"""Ranked search of all documents for the terms of a set of queries.

Scores grow with a term's count and rarity, and shrink with a document's length.
One pass over the texts keeps the counts of query terms only.  Then each query
groups a task's documents by the bitmap of terms they hold.  A bitmap bounds the
scores of its group, so groups are scored from the highest bound down, until no
other group can reach the best scores found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.batches import add_columns, text_slices
from tillsight.llm.stored import stored
from tillsight.llm.words import NOT_WORD, Words

#: Text of the queries that are answered together; more queries take more passes.
QUERY_BYTES = 4_000_000
#: Documents whose scores are computed together, at least.
SCORED_ROWS = 256


def _query_terms(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted codes of the distinct terms of each text."""
    terms = []
    for part in text_slices(pa.array(texts, pa.string())):
        words = Words(part, NOT_WORD)
        terms += [np.unique(words.code[a:b]) for a, b in zip(words.first, words.first[1:])]
    return terms


def _term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, the number of terms ``n``, and places in ``vocabulary`` with the ``counts`` of those terms."""

    def start():
        def compute(batch: pa.RecordBatch) -> list:
            sizes, held, places, counts = ([np.empty(0, np.int64)] for _ in range(4))
            for texts in text_slices(batch.column("text")):
                words = Words(texts, NOT_WORD)
                place = np.searchsorted(vocabulary, words.code)
                place[place == len(vocabulary)] = 0
                known = vocabulary[place] == words.code
                found, count = np.unique(words.row[known] * len(vocabulary) + place[known], return_counts=True)
                sizes.append(words.count)
                held.append(np.bincount(found // len(vocabulary), minlength=len(texts)))
                places.append(found % len(vocabulary))
                counts.append(count)
            ends = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(held))]), pa.int32())
            return [pa.array(np.concatenate(sizes), pa.int64()),
                    *(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(v), pa.int32())) for v in (places, counts))]

        return compute

    return add_columns(docs.select("doc_id", "text"), "n long, terms array<int>, counts array<int>", start, without=("text",))


class _Best:
    """The highest scores of one query so far; equal scores by the smaller document."""

    def __init__(self, size: int):
        self.size, self.least = size, 1
        self.docs, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        able = scores >= self.least
        docs, scores = np.concatenate([self.docs, docs[able]]), np.concatenate([self.scores, scores[able]])
        order = np.lexsort([docs, -scores])[:self.size]
        self.docs, self.scores = docs[order], scores[order]
        if len(order) == self.size:
            self.least = int(self.scores[-1])


def _parts(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    return (1_000_000_000 * counts) // (1000 * counts + 20 * length)


def _score_groups(best: _Best, docs: np.ndarray, counts: np.ndarray, length: np.ndarray, weights: np.ndarray) -> None:
    """Add the best of ``docs`` to ``best``; ``counts`` has a row for each and a column for each term."""
    held = np.packbits(counts > 0, axis=1)
    masks, group = np.unique(held.view(f"V{held.shape[1]}").ravel(), return_inverse=True)
    bits = np.unpackbits(masks.view(np.uint8).reshape(len(masks), -1), axis=1, count=len(weights))
    most = bits @ (weights * _parts(np.maximum(counts.max(axis=0), 1), length.min()))
    order = np.argsort(-most, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    rows = np.argsort(rank[group], kind="stable")
    bound = most[group[rows]]
    done = 0
    while done < len(rows) and bound[done] >= best.least:
        # whole groups, and none that can't reach the list
        stop = np.searchsorted(-bound, -bound[min(done + SCORED_ROWS, len(rows)) - 1], "right")
        part = rows[done:min(stop, np.searchsorted(-bound, -best.least, "right"))]
        best.add(docs[part], (weights * _parts(counts[part], length[part, None])).sum(axis=1))
        done = stop


def _candidates(held: DataFrame, terms: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int,
                top: int) -> DataFrame:
    """The ``top`` documents of each task for each query, as ``query`` (its place), ``doc_id`` and ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(top) for _ in terms]
        for batch in batches:
            column = {name: batch.column(name) for name in ("doc_id", "n", "terms", "counts")}
            docs, n = column["doc_id"].to_numpy(), column["n"].to_numpy()
            length = 50 + (50 * n * n_docs) // n_terms
            row = np.repeat(np.arange(len(docs)), pa.compute.list_value_length(column["terms"]).to_numpy())
            place, count = (column[name].flatten().to_numpy() for name in ("terms", "counts"))
            order = np.argsort(place, kind="stable")
            row, count = row[order], count[order]
            ends = np.searchsorted(place[order], np.arange(len(weights) + 1))
            for query, found in zip(terms, best):
                counts = np.zeros((len(docs), len(query)), np.int64)
                for k, term in enumerate(query):
                    counts[row[ends[term]:ends[term + 1]], k] = count[ends[term]:ends[term + 1]]
                some = np.flatnonzero(counts.any(axis=1))
                if len(some):
                    _score_groups(found, docs[some], counts[some], length[some], weights[query])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(best)), [len(b.docs) for b in best]), pa.int32()),
            *(pa.array(np.concatenate([np.empty(0, np.int64), *values])) for values in
              ([b.docs for b in best], [b.scores for b in best]))],
            ["query", "doc_id", "score"])

    return held.mapInArrow(run, "query int, doc_id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents for each row of ``queries`` (``item_id``, ``text``), by ``rank`` from 1.

    A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z
    in lower case.  Each weighs ``floor(1000 ln((2N+2)/(2df+1)))``, where ``N``
    documents have terms and ``df`` have this one.  In a document with ``tf`` of it
    and ``n`` terms, it adds ``10^9 tf div (1000 tf + 20 m)`` times its weight, where
    ``m`` is 50 plus half the length relative to the mean in percent.  Documents
    scoring 0 aren't returned, so queries without known terms have no rows; ties
    go to the smaller ``doc_id``.

    Rows of ``queries`` with the same ``item_id`` are one query.  Null texts have no
    terms.  Rows of ``docs`` without ``doc_id`` count in the statistics but aren't
    returned; repeated ones are ranked one by one.  Other columns are ignored.
    """
    queries = queries.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // QUERY_BYTES
    parts = [_ranked(docs, queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), top) for i in range(passes)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def _ranked(docs: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession
    rows = queries.collect()
    codes = _query_terms([r.text for r in rows])
    vocabulary = np.unique(np.concatenate([*codes, np.zeros(1, np.uint64)]))
    terms = [np.searchsorted(vocabulary, c) for c in codes]
    held = stored(_term_counts(docs, vocabulary), "query-terms")
    n_docs, n_terms = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    known = np.zeros(len(vocabulary), np.int64)
    for term, count in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        known[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in known.tolist()])
    found = _candidates(held.filter("doc_id is not null and n > 0"), terms, weights, n_docs, max(1, n_terms), top)
    best_first = [F.col("score").desc(), F.col("doc_id")]
    # the lists of many tasks are cut in two steps, so that no task gets all of a query's
    for group in (["query", F.pmod("doc_id", F.lit(64))], ["query"]):
        found = (found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best_first)))
                 .filter(F.col("rank") <= top))
    names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)],
                                  f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
