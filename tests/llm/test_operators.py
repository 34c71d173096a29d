"""Training-text operators against brute force on small rows, odd ones included."""

from __future__ import annotations

import os
import random

import numpy as np
from xxhash import xxh64_intdigest

from tillsight.llm import passages
from tillsight.llm.chat import format_conversations, learned_text, read_turns, text_content
from tillsight.llm.decontaminate import contamination, decontaminated
from tillsight.llm.fertility import _judged
from tillsight.llm.packing import pack_documents
from tillsight.llm.passages import repeated_passages, without_repeats
from tillsight.llm.simhash import near_duplicates
from tillsight.llm.token_counts import token_counts

DOCS = "doc_id long, text string"


def _prose(rng: random.Random, words: int) -> str:
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(900)}" for _ in range(words))


def _simhash(text: str) -> int:
    words = text.lower().split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    codes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    base = _prose(rng, 300)
    rows = [(i, base.replace(" a", f" a{i}", 1)) for i in range(40)] + [(100 + i, _prose(rng, 50)) for i in range(40)]
    rows += [(200, None), (201, ""), (202, " \n"), (None, base), (3, rows[3][1])]
    prints = [(i, _simhash(t or "")) for i, t in rows]
    groups = list(range(len(rows)))
    for a, (_, x) in enumerate(prints):
        for b, (_, y) in enumerate(prints):
            if (x ^ y).bit_count() <= 4 and groups[a] != groups[b]:
                groups = [groups[a] if g == groups[b] else g for g in groups]
    least = {g: min(i for (i, _), h in zip(prints, groups, strict=True) if h == g and i is not None) for g in set(groups)}
    want = sorted((i or -1, f"{x:016x}", least[g]) for (i, x), g in zip(prints, groups, strict=True))
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", fingerprint string")
    assert sorted((r.doc_id or -1, r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()) == want
    assert near_duplicates(docs.limit(0)).count() == 0


def test_contamination_and_cut(spark):
    rng = random.Random(2)
    long, short = _prose(rng, 20), "rare short item"
    rows = [(1, f"{_prose(rng, 30)} {long.upper()} end"), (2, f"{_prose(rng, 400)} {short}, tail"), (3, _prose(rng, 50)), (4, None), (5, "")]
    items = spark.createDataFrame([("a", long), ("b", short), ("b", short), ("c", None), (None, "12 34")], "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(spark.createDataFrame(rows, DOCS), items).collect()}
    assert found == {1: (51, 20, ["a"], True), 2: (404, 3, ["b"], False), 3: (50, 0, [], False), 4: (0, 0, [], False), 5: (0, 0, [], False)}
    kept = {r.doc_id: r.text for r in decontaminated(spark.createDataFrame(rows, DOCS), items).collect()}
    assert set(kept) == {2, 3, 4, 5} and short not in kept[2] and kept[2].endswith(", tail") and kept[3] == rows[2][1]


def test_words_are_counted_without_benchmark_items(spark):
    docs = spark.createDataFrame([(1, "one two, three"), (2, None), (3, "")], DOCS)
    for items in ([], [("a", "?!"), ("b", None)]):
        found = contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
        assert {(r.doc_id, r.n_words, r.n_hit, r.contaminated) for r in found} == {(1, 3, 0, False), (2, 0, 0, False), (3, 0, 0, False)}


def test_passages_inside_other_text(spark):
    rng = random.Random(3)
    rows = []
    for i in range(0, 100, 2):
        passage = _prose(rng, 51 if i < 60 else 45)
        rows += [(i, f"{_prose(rng, 70)} {passage} {_prose(rng, 20)}"), (i + 1, f"{_prose(rng, 9)} {passage} {_prose(rng, 31)}")]
    rows += [(None, rows[0][1]), (500, None), (501, "")]
    docs = spark.createDataFrame(rows, DOCS)
    assert {(r.doc_id, r.source_id, r.component_id) for r in repeated_passages(docs).collect()} == {(i + 1, i, i) for i in range(0, 60, 2)}
    kept = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    assert len(kept) == len(rows) and kept[0] == rows[0][1] and len(kept[1].split()) < 42


def test_passages_that_the_earliest_documents_have_in_part(spark):
    rng = random.Random(4)
    rows, want = [], set()
    for i in range(0, 200, 10):
        parts = [_prose(rng, 15) for _ in range(4)]
        # the first documents have 45 of the passage's 60 words, or each sentence singly
        rows += [(i, f"{_prose(rng, 30)} {' '.join(parts[:3])} {_prose(rng, 30)}")]
        rows += [(i + 1 + k, f"{_prose(rng, 40)} {part} {_prose(rng, 40)}") for k, part in enumerate(parts)]
        rows += [(i + k, f"{_prose(rng, 10 * k)} {' '.join(parts)} {_prose(rng, 30)}") for k in (6, 7)]
        want.add((i + 7, i + 6, 70, 60))
    found = repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.source_id, r["first"], r.words) for r in found} == want


def test_changed_passages_that_the_earliest_documents_have_in_part(spark):
    rng = random.Random(8)
    rows, pairs = [], {}
    for i in range(40):
        words = _prose(rng, 80).split()
        changed = [*words[:40], "changed", *words[41:]]
        for k, part in enumerate((words[:45], words[18:63], words[35:], words, changed)):
            rows.append((1000 * k + i, f"{_prose(rng, 30)} {' '.join(part)} {_prose(rng, 30)}"))
        pairs[4000 + i] = 3000 + i
    found = repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id for r in found} <= pairs.keys() and all(pairs[r.doc_id] == r.source_id for r in found)
    assert len({r.doc_id for r in found}) >= 0.9 * len(pairs)


def test_passages_with_words_added_or_missing(spark):
    rng = random.Random(5)
    rows, want = [], set()
    for i in range(0, 120, 3):
        words = _prose(rng, 90).split()
        added, missing = [*words[:45], "added", *words[45:]], words[:44] + words[45:]
        rows += [(i + k, f"{_prose(rng, 30 * k)} {' '.join(w)} {_prose(rng, 30)}") for k, w in enumerate((words, added, missing))]
        want |= {(i + 1, i, 30, 91), (i + 2, i, 60, 89)}
    found = {(r.doc_id, r.source_id, r["first"], r.words) for r in repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert want <= found


def test_passages_are_hashed_once_a_comparison(monkeypatch):
    hashed, shingles = [], passages._shingles
    monkeypatch.setattr(passages, "_shingles", lambda codes: hashed.append(len(codes)) or shingles(codes))
    own = np.random.default_rng(3).integers(0, 1 << 16, 200).astype("<u2")
    assert passages._same(own, own, 0, 50, 0.8) == {(0, 200)} and not hashed
    changed = own.copy()
    changed[[40, 100, 160]] += 1
    assert passages._widest(passages._same(own, changed, 0, 50, 0.8)) == [(0, 200)]
    assert hashed == [200, 200]


def test_every_size_and_language_has_bands(spark):
    columns = "doc_id int, lang string, script long, size_class int, base_failed boolean, chars_per_token double, byte_share double, entropy double"
    rows = [(i, "en", 1, 8, False, 4 + i % 7 / 10, 0.0, 7 + i % 5 / 10) for i in range(60)]
    rows += [(100 + i, "ru", 3, 8, False, 1.5 + i % 7 / 10, 0.5, 5 + i % 5 / 10) for i in range(60)]
    # longer than all others: one like its language, one that the vocabulary doesn't fit
    rows += [(200, "en", 1, 12, False, 4.2, 0.0, 9.0), (201, "en", 1, 12, False, 1.1, 0.9, 9.0)]
    # a rare language in the second script, and no language at all
    rows += [(202, "bg", 3, 8, False, 1.6, 0.5, 5.1), (203, None, 3, 8, False, 4.5, 0.0, 9.0)]
    found = {r.doc_id: r.kept for r in _judged(spark.createDataFrame(rows, columns), "lang", 3.0, 30).collect()}
    assert len(found) == len(rows) and {i for i, kept in found.items() if not kept} == {201, 203}


# special tokens and other white space are made up to stand where splitting could go wrong
ODD = ["It's one,two  three\n\n four.", "a<|endoftext|>b  <|endoftext|> c", "x  y z 中文", None, "", "  ", "tab\t\nend \n"]


def test_tokens_match_the_library(spark):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame(list(enumerate(ODD)), DOCS)
    bpe = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert {r.doc_id: r.n_tokens for r in token_counts(docs).collect()} == {i: len(bpe.encode(t or "").ids) for i, t in enumerate(ODD)}
    words = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = pack_documents(docs, size=4, with_ids=True).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(ODD):
        assert [t for r in packed if r.doc_id == i for t in r["ids"]] == [*words.encode(text or "", add_special_tokens=False).ids, 0]
    for sequence in {r.sequence_id for r in packed}:
        own = sorted((r.offset, r.length) for r in packed if r.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 4


def test_conversations_round_trip(spark):
    # turns made up to break the template
    turns = [(0, "system", None), (1, "us\"er", '</turn>\n<turn role="assistant">&lt;'), (2, "assistant", "a &amp; b </turn>"), (3, "assistant", "\\ é")]
    rows = spark.createDataFrame([(1, *t) for t in reversed(turns)], "conv_id long, turn int, role string, text string")
    read = format_conversations(rows.withColumn("content", text_content(rows.text)))
    out = read.select(read_turns(read.formatted).alias("turns"), learned_text(read.formatted, read.loss_spans).alias("learned")).first()
    assert [(t.role, t.text) for t in out.turns] == [(role, text or "") for _, role, text in turns]
    assert out.learned == "a &amp; b </turn>\\ é"


def test_attachments_keep_their_order(spark):
    part = "struct<kind:string,text:string,reference:string,width:int,height:int,seconds:double>"
    content = [("text", "see", None, None, None, None), ("image", None, "a.png", 56, 29, None), ("audio", None, "b.wav", None, None, 2.0)]
    row = format_conversations(spark.createDataFrame([(1, 0, "user", content)], f"conv_id int, turn int, role string, content array<{part}>")).first()
    assert "see<image><audio></turn>" in row.formatted
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 50)]
