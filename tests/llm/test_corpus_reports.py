"""Search, mixing and the filter audit against SQL and brute force, odd rows included."""

from __future__ import annotations

import math
import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tillsight.llm import jobs
from tillsight.llm.filter_audit import earlier_copies, filter_interactions
from tillsight.llm.mixing import mixed, source_targets
from tillsight.llm.search import ranked_search

DOCS = "doc_id long, text string, source string, score string"


def _prose(rng: random.Random, words: int) -> str:
    return " ".join(f"{rng.choice('abcd')}{int(rng.paretovariate(0.6)) % 97}" for _ in range(words))


def _search(docs, items, top):
    def terms(text):
        folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)

    held = [(i, terms(t)) for i, t in docs]
    n_docs, n_terms = sum(1 for _, t in held if t), sum(len(t) for _, t in held)
    found = set()
    for item, text in items:
        scores = []
        for doc, words in held:
            m = 50 + 50 * len(words) * n_docs // max(1, n_terms)
            score = 0
            for term in set(terms(text)) & set(words):
                df = sum(1 for _, t in held if term in t)
                score += (math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                          * (10**9 * words.count(term) // (1000 * words.count(term) + 20 * m)))
            if score and doc is not None:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return found


def test_search_matches_brute_force(spark):
    rng = random.Random(5)
    docs = [(i, _prose(rng, rng.choice([1, 5, 60, 400]))) for i in range(600)]
    docs += [(700 + i, "Same TEXT, twice: naïve") for i in range(30)] + [(800, None), (801, ""), (802, "?!"), (None, "a1 a2 naïve")]
    items = [("long", _prose(rng, 90)), ("short", "A1"), ("tie", "naïve text"), ("none", "unheard"), ("empty", ""), (None, "b2 c3"), ("null", None)]
    table = spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS)
    queries = spark.createDataFrame(items, "item_id string, text string")
    for parts in (1, 40):
        found = ranked_search(table.repartition(parts), queries, top=20).collect()
        assert {tuple(r) for r in found} == _search(docs, items, 20)
    assert ranked_search(table, queries.limit(0)).count() == ranked_search(table.limit(0), queries).count() == 0


def test_search_and_filter_audit_match_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        assert_same(jobs.benchmark_search(spark, folder), jobs.reference_sql("benchmark_search"), folder)
        assert_same(jobs.filter_audit(spark, folder), jobs.reference_sql("filter_audit"), folder)


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), ("", 90), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in source_targets(sizes).collect()}
    # "" and "a" stop at twice their sizes; the others weigh 1 and 5
    assert found[""] == 180 and found["a"] == 20 and found[None] == 0
    assert found["c"] == pytest.approx(2000) and found["b"] == pytest.approx(3150 - 2200)


def test_mix_reaches_targets_with_whole_documents(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([None, "", "x", "y"]) if i % 3 else "hot", rng.randrange(1, 900), rng.choice([1.0, 4.0, None]), "own")
            for i in range(30_000)] + [(None, "x", None, 1.0, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, worth double, target string")
    found = mixed(docs, F.col("worth"), weights=(3, 1)).collect()
    again = mixed(docs.repartition(7), F.col("worth"), weights=(3, 1)).collect()
    assert len(found) == len(rows) and sorted(again, key=str) == sorted(found, key=str)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in found)
    for source in (None, "", "x", "y", "hot"):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 450 and own[0].source_size == sum(r.size for r in own)
    # three quarters of the hot source are taken, the better documents more often
    taken = {w: [r.taken > 0 for r in found if r.source == "hot" and r.worth == w] for w in (1.0, 4.0)}
    assert sum(taken[4.0]) / len(taken[4.0]) > 0.9 > 0.7 > sum(taken[1.0]) / len(taken[1.0])
    assert mixed(docs.limit(0)).count() == 0


def test_earlier_copies_and_odd_rows_of_the_audit(spark):
    rows = [(i, "copied text" if i % 2 else f"own {i}", "s", "z") for i in range(200)] + [(7, "copied text", "s", "z"), (None, "copied text", None, "z"),
                                                                                         (900, None, None, "z"), (901, "", "", "z")]
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted(r.doc_id for r in earlier_copies(docs).collect()) == sorted([*range(3, 200, 2), 7])
    labels = spark.createDataFrame([(3, 1, 0), (3, 0, 0), (901, 0, 1)], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): r for r in
             filter_interactions(docs, labels, {"S": F.char_length("text") < 6}, copies="T", part="source").collect()}
    assert len(found) == 2 * 2 * 2 and {k[1] for k in found} == {"".join(p) for p in permutations("ST")}
    first, second = found["s", "ST", 1], found["s", "ST", 2]
    assert (first.removed, second.removed, second.good_lost, second.kept, second.shapley) == (5, 100, 1, 96, 200)
    assert (found["", "TS", 1].removed, found["", "TS", 1].toxic_lost, found["", "TS", 2].removed, found["", "TS", 2].redundant) == (1, 1, 1, 1)
    assert filter_interactions(docs.limit(0), labels, {"S": F.lit(True)}, copies="T", part="source").count() == 0
