"""Benchmark passages inside training documents, found with a suffix automaton.

All items of a benchmark, as lower-cased words, go into one generalised suffix
automaton.  Each document's words stream through it; the length of the longest
match that ends at a word shows whether a window of an item ends there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import Texts, add_columns, text_slices
from tillsight.llm.stored import stored
from tillsight.llm.words import NOT_WORD, Words

#: Characters of benchmark text in one automaton; a larger benchmark takes several passes.
PART_CHARS = 8_000_000


class SuffixAutomaton:
    """Windows of ``width`` words of all items; a shorter item is one window."""

    def __init__(self, items: list[tuple[str | None, list[int]]], width: int):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: By state: lengths of windows that are suffixes of its strings, with their items.
        self.windows: list[dict[int, set[str | None]]] = [{} for _ in self.next]
        for name, words in items:
            size, state, length = min(width, len(words)), 0, 0
            for word in words:
                state, length = self.step(state, length, word)
                while state and self.length[self.link[state]] >= size:
                    state = self.link[state]
                length = min(length, self.length[state])
                if length >= size:
                    self.windows[state].setdefault(size, set()).add(name)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            for size, names in self.windows[self.link[state]].items():
                self.windows[state].setdefault(size, set()).update(names)
        self.words = np.array(sorted({w for _, words in items for w in words}), np.uint64)
        self.shortest = min((min(width, len(words)) for _, words in items if words), default=width)

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly ``state``'s longest string and ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The longest match that ends with ``word``, after one of ``length`` words in ``state``."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        return (self.next[state][word], length + 1) if word in self.next[state] else (0, 0)

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, set[str | None]]]:
        """First and last place of the longest window that ends at each word, and the items of all that do."""
        state = length = 0
        for at, word in enumerate(words):
            state, length = self.step(state, length, word)
            fitting = [size for size in self.windows[state] if size <= length]
            if fitting:
                yield at - max(fitting) + 1, at, set().union(*(self.windows[state][s] for s in fitting))


def _scan(automaton: SuffixAutomaton, texts: Texts) -> tuple[Words, np.ndarray, list[set[str | None]]]:
    """Words of the texts, which of them are hit, and each text's items."""
    words = Words(texts, NOT_WORD)
    known = automaton.words[np.minimum(np.searchsorted(automaton.words, words.code), len(automaton.words) - 1)] == words.code
    joined = known[1:] & known[:-1] & (words.row[1:] == words.row[:-1])
    first = np.flatnonzero(known & ~np.concatenate([[False], joined])[:len(known)])
    last = np.flatnonzero(known & ~np.concatenate([joined, [False]])[:len(known)])
    hit, items = np.zeros(len(known), bool), [set() for _ in range(len(texts))]
    # a window has only words of the benchmark, so shorter stretches of them can't hold one
    long = last - first + 1 >= automaton.shortest
    for a, b in zip(first[long].tolist(), last[long].tolist(), strict=True):
        for start, stop, names in automaton.hits(words.code[a:b + 1].tolist()):
            hit[a + start:a + stop + 1] = True
            items[words.row[a]] |= names
    return words, hit, items


def _parts(benchmark: DataFrame) -> Iterator[list[tuple[str | None, list[int]]]]:
    part, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text").filter("text is not null").distinct()
    for name, text in rows.toLocalIterator():
        words = Words(next(text_slices(pa.array([text]))), NOT_WORD).code.tolist()
        if words:
            part.append((name, words))
            size += len(text)
        if size >= PART_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` and ``items``.

    ``spans`` are the stretches of words inside an occurrence of a benchmark
    window: first word, number of words, and their bytes in the UTF-8 text
    (``start``, ``stop``).  ``items`` are the item_ids (as strings, sorted) with
    a window in the text; an item without item_id counts for spans only.  A null
    text has no words.  Columns of these names in ``docs`` are replaced.
    """
    columns = "n_words long, spans array<struct<first:int,words:int,start:int,stop:int>>, items array<string>"
    plain, number = docs, None
    docs = add_columns(docs, columns, lambda: _nothing_found)
    for number, part in enumerate(_parts(benchmark)):
        # plain lists and dictionaries, so that executors need no installed copy of this class
        states = docs.sparkSession.sparkContext.broadcast(vars(SuffixAutomaton(part, width)))
        docs = _overlap(stored(docs, "overlap") if number else docs, states)
    # each part counts the words, so without any they are still to count
    return add_columns(plain, columns, lambda: _word_counts) if number is None else docs


def _nothing_found(batch: pa.RecordBatch) -> list:
    n = len(batch)
    return [[0] * n, [[]] * n, [[]] * n]


def _word_counts(batch: pa.RecordBatch) -> list:
    counts = [n for texts in text_slices(batch.column("text")) for n in Words(texts, NOT_WORD).count.tolist()]
    return [counts, *_nothing_found(batch)[1:]]


def _overlap(docs: DataFrame, states) -> DataFrame:
    """Add what one part of the benchmark hits to the spans and items found so far."""

    def start():
        automaton = SuffixAutomaton([], 1)
        vars(automaton).update(states.value)

        def compute(batch: pa.RecordBatch) -> list:
            counts, spans, items = [], [], []
            for texts in text_slices(batch.column("text")):
                words, hit, names = _scan(automaton, texts)
                counts.extend(words.count.tolist())
                for row, found in enumerate(names):
                    here = slice(texts.first + row, texts.first + row + 1)
                    before = batch.column("spans")[here].to_pylist()[0]
                    if not found and not before:
                        spans.append([])
                        items.append(batch.column("items")[here].to_pylist()[0])
                        continue
                    own = hit[words.first[row]:words.first[row + 1]].copy()
                    for span in before:
                        own[span["first"]:span["first"] + span["words"]] = True
                    spans.append(_spans(own, words, row, int(texts.offsets[row])))
                    items.append(sorted((found - {None}) | set(batch.column("items")[here].to_pylist()[0])))
            return [counts, spans, items]

        return compute

    return add_columns(docs, "n_words long, spans array<struct<first:int,words:int,start:int,stop:int>>, items array<string>", start)


def _spans(hit: np.ndarray, words: Words, row: int, offset: int) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))).tolist()
    at = int(words.first[row])
    return [{"first": a, "words": b - a, "start": int(words.start[at + a]) - offset, "stop": int(words.stop[at + b - 1]) - offset}
            for a, b in zip(edges[::2], edges[1::2], strict=True)]


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, words_per_hit: int = 20) -> DataFrame:
    """``docs`` as :func:`benchmark_overlap` returns it, with ``n_hit`` and ``contaminated``.

    A document is contaminated when at least one of ``words_per_hit`` words is hit.
    """
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    return (benchmark_overlap(docs, benchmark, width).withColumn("n_hit", n_hit)
            .withColumn("contaminated", F.expr(f"n_hit > 0 and {words_per_hit} * n_hit >= n_words")))


def cut_spans(docs: DataFrame) -> DataFrame:
    """``docs`` without the bytes of ``spans`` in each text; a text without spans stays as it is."""

    def start():
        def compute(batch: pa.RecordBatch) -> list:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                text = text.as_py()
                if text is not None and (spans := spans.as_py()):
                    data = text.encode()
                    ends = [(0, 0), *((s["start"], s["stop"]) for s in spans), (len(data), 0)]
                    text = b"".join(data[a:b] for (_, a), (b, _) in zip(ends, ends[1:])).decode()
                out.append(text)
            return [out]

        return compute

    return add_columns(docs, "text string", start)


def decontaminated(docs: DataFrame, benchmark: DataFrame, width: int = 13, words_per_hit: int = 20) -> DataFrame:
    """Documents that aren't contaminated, without the benchmark passages inside them."""
    kept = contamination(docs, benchmark, width, words_per_hit).filter("not contaminated")
    return cut_spans(kept).select(*docs.columns)
