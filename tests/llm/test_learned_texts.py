"""Learned training-text operators: exact parts against brute force, the rest on texts that they never learned from."""

from __future__ import annotations

import math
import random
from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from tillsight.llm import language_model
from tillsight.llm.fertility import quality_rules
from tillsight.llm.language_id import language_predictions
from tillsight.llm.language_model import document_scores
from tillsight.llm.toxicity import labelled_toxicity

DOCS = "doc_id long, text string"


def _text(rng: random.Random, letters: str, words: int) -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words))


def test_likelihoods_match_counts(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["The", "the", "cat", f"w{rng.randrange(40)}"]) for _ in range(rng.randrange(30)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "unseen words only"), (63, "the " * 20_000), (5, rows[5][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", rare string")
    learn = F.col("doc_id") % 5 != 2

    def tokens(text: str | None) -> list[str | None]:
        return [*(text or "").lower().split(), None]

    counts = Counter(t for i, text in rows if i % 5 != 2 for t in tokens(text))
    total, distinct = counts.total(), len(counts)
    found = document_scores(docs, learn).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        mine = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in mine)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(counts[t] > 0 for t in mine), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert document_scores(docs.limit(0), learn).count() == 0


def test_model_reads_every_document_it_may_learn_from(spark, monkeypatch):
    read = []
    monkeypatch.setattr(language_model, "read_on", lambda model, docs, *_: read.extend(r.text for r in docs.collect()) or model)
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(40)], DOCS)
    document_scores(docs, F.col("doc_id") % 5 != 2)
    assert sorted(read) == sorted(f"text {i}" for i in range(40) if i % 5 != 2)


def test_languages_of_unseen_texts(spark):
    # made-up languages: each has letters of its own, and some that all share
    rng = random.Random(5)
    letters = {"aa": "abcdest", "bb": "fghiest", "cc": "жзийест", "dd": "klmnest"}
    rows = [(i, _text(rng, letters[lang], 60), lang) for i, lang in enumerate(sorted(letters) * 40)]
    learned, unseen = (spark.createDataFrame(part, DOCS + ", lang string") for part in (rows[:120], rows[120:]))
    got = language_predictions(unseen.withColumn("score", F.lit("old")), learned).collect()
    assert sum(r.lang_pred == r.lang for r in got) >= 38 and all(0 <= r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !"), (4, _text(rng, letters["cc"], 30_000))], DOCS)
    assert {r.doc_id: r.lang_pred for r in language_predictions(odd, learned).collect()} == {1: "und", 2: "und", 3: "und", 4: "cc"}
    assert [r.lang_pred for r in language_predictions(odd, learned.limit(0)).collect()] == ["und"] * 4


def test_toxicity_of_unseen_texts(spark):
    # made-up stand-ins for toxic words; only some of the toxic texts have a label
    rng = random.Random(6)
    rows = []
    for i in range(900):
        words = _text(rng, "abcdefgh", 40).split()
        toxic = i % 6 == 0
        rows.append((i, " ".join(words + [rng.choice(["zzgrim", "zzfoul", "zzvile"]) for _ in range(4 * toxic)]), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], DOCS)
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 2 == 0] + [(None, 1), (3, None)], "doc_id long, toxic int")
    learn = F.col("doc_id") % 5 != 2
    scores = {r.doc_id: r.score for r in labelled_toxicity(docs, labels, learn).collect()}
    assert len(scores) == 902 and all(0 <= s <= 1 for s in scores.values())
    unseen = [(scores[i], t) for i, _, t in rows if i % 5 == 2]
    ranked = [t for _, t in sorted(unseen, reverse=True)]
    assert all(ranked[:sum(ranked)])
    assert labelled_toxicity(docs, labels.limit(0), learn).count() == 902


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, "\n".join(" ".join(rng.choice(["a", "Bé", "#c", "<d>", "e"]) for _ in range(rng.randrange(9))) for _ in range(6))) for i in range(80)]
    rows += [(80, None), (81, ""), (82, " \n\n "), (83, "same line\n" * 5000)]
    texts = dict(rows)
    for r in quality_rules(spark.createDataFrame([(*r, "xx") for r in rows], DOCS + ", lang string")).collect():
        text = texts[r.doc_id] or ""
        words, lines = text.split(), [line for line in text.split("\n") if line.split()]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r.base_failed and r.kept)


def test_pipeline_packs_what_its_stages_keep(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    pieces = corpus_pipeline.run(spark, sf_small).collect()
    assert {p.doc_id for p in pieces} <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert len({p.doc_id for p in pieces}) > 0.5 * docs.count()
    assert all(len(p["ids"]) == p.length for p in pieces)
    ends: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 2048
