"""Passages that several documents share, wherever they stand in them.

Texts are cut into paragraphs of a fixed number of words that begin where the
words themselves say so, so a passage has the same paragraphs in any
surroundings.  MinHash values of their five-word shingles, in bands, bring like
paragraphs together.  Each is then compared with the earliest document that has
its like: side by side from the paragraph outwards, by words and by the exact
Jaccard similarity of the shingles.

The earliest document with a paragraph may lack the rest of a passage that later
ones share.  So wherever more than two places have a whole paragraph, every stretch
of the least length is looked up too, and its earliest holder has all of it.
Changed copies have no such stretch in common.  Where more than two places have a
MinHash value and no passage was found, pairs of values about as far apart as a passage
is long are looked up instead: their earliest holder reaches from one to the other.
"""

from __future__ import annotations

from bisect import bisect
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.batches import add_columns, text_slices
from tillsight.llm.components import connected_components
from tillsight.llm.stored import stored
from tillsight.llm.words import WHITE_SPACE, Words, mixed

#: Words of a paragraph, of a shingle, and within which at least one paragraph begins.
PARAGRAPH, SHINGLE, WITHIN = 20, 5, 28
#: Bytes that stand for a word when passages are compared.
CODE = 2
#: Bytes of texts whose words are read together.
SLICE = 250_000
#: Keys with one in ``HOT`` rows or more are dealt out over ``SPREAD`` parts.
HOT, SPREAD = 1_000, 256
_BANDS = 0x9E3779B97F4A7C15


def bands_for(similarity: float, recall: float) -> int:
    """Bands of one MinHash value that bring ``recall`` of pairs of this ``similarity`` together."""
    return max(1, ceil(log(1 - recall) / log(1 - similarity)))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _paragraphs(words: Words, bands: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Places and codes of whole paragraphs, and of the shingles that give their MinHash values, each once.

    Paragraphs begin at the lowest shingle of any ``WITHIN`` neighbours in a text.
    """
    place, code = words.runs(SHINGLE)
    shingles = np.full(len(words.code), np.uint64(0))
    shingles[place] = np.maximum(code, np.uint64(1))
    if len(shingles) < PARAGRAPH + WITHIN:
        return [(np.empty(0, np.int64), np.empty(0, np.uint64))] * 2
    low = _lowest(shingles, WITHIN)  # 0 where a shingle would reach into the next text
    chosen = np.zeros(len(shingles), np.uint64)
    reach = np.concatenate([np.zeros(WITHIN - 1, np.uint64), low, np.zeros(WITHIN - 1, np.uint64)])
    chosen[:] = ~_lowest(~reach, WITHIN)
    at = np.flatnonzero((chosen == shingles) & (shingles > 0))
    at = at[at + PARAGRAPH <= words.first[words.row[at] + 1]]
    whole = np.zeros(len(at), np.uint64)
    for k in range(0, PARAGRAPH, SHINGLE):
        whole = mixed(whole ^ shingles[at + k]) + np.uint64(k)
    wholes = at, whole
    at = at[(at == 0) | (shingles[at] != shingles[at - 1])]
    own = shingles[at[:, None] + np.arange(PARAGRAPH - SHINGLE + 1)]
    found = []
    for band in range(bands):
        values = mixed(own ^ np.uint64(_BANDS * (band + 1) % (1 << 64)))
        least = values.argmin(axis=1)
        # neighbours overlap, so they often have the same lowest shingle
        chosen, first = np.unique(at + least, return_index=True)
        found.append((chosen, values[first, least[first]]))
    place = np.concatenate([f[0] for f in found])
    order = np.argsort(place, kind="stable")
    return [wholes, (place[order], np.concatenate([f[1] for f in found])[order])]


def _read(docs: DataFrame, bands: int) -> DataFrame:
    """Each document's words as short codes, and its paragraphs' codes and MinHash values with their places."""

    def start():
        def compute(batch: pa.RecordBatch) -> list:
            codes, lists = [], [[] for _ in range(4)]
            for texts in text_slices(batch.column("text"), SLICE):
                words = Words(texts, WHITE_SPACE)
                short = words.code.astype("<u2").tobytes()
                codes.extend(short[CODE * a:CODE * b] for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True))
                for k, (at, values) in enumerate(_paragraphs(words, bands)):
                    edge = pa.array(np.searchsorted(at, words.first).astype(np.int32))
                    lists[2 * k].append(pa.ListArray.from_arrays(edge, pa.array((at - words.first[words.row[at]]).astype(np.int32))))
                    lists[2 * k + 1].append(pa.ListArray.from_arrays(edge, pa.array(values.view(np.int64))))
            return [codes, *(pa.concat_arrays(c) for c in lists)] if codes else [[]] * 5

        return compute

    known = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    return add_columns(known.withColumn("text_code", F.xxhash64("text")),
                       "words binary, begins array<int>, wholes array<long>, places array<int>, keys array<long>", start).drop("text")


def _joined(rows: DataFrame, keys: DataFrame, key: str, held: str) -> DataFrame:
    """``rows`` joined with ``keys``, which has each ``key`` once and says how many rows have it.

    Rows of a key that holds a thousandth of all or more are dealt out by document;
    there are a thousand such keys at most.
    """
    hot = [r[0] for r in keys.filter(F.col(held) >= F.greatest(keys.agg(F.sum(held)).scalar() / HOT, F.lit(HOT))).select(key).collect()]
    if not hot:
        return rows.join(keys, key)
    is_hot, parts = F.col(key).isin(hot), F.lit(SPREAD)
    rows = rows.withColumn("_part", F.when(is_hot, F.pmod(F.xxhash64("doc_id"), parts)).otherwise(0))
    keys = keys.withColumn("_part", F.explode(F.when(is_hot, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(F.lit(0).cast("long")))))
    return rows.join(keys, [key, "_part"]).drop("_part")


def _whole_paragraphs(read: DataFrame) -> DataFrame:
    """Paragraphs that several documents have word for word, with their earliest place and how many places have them."""
    paragraphs = (read.select("doc_id", "begins", F.posexplode("wholes").alias("n", "whole"))
                  .select("whole", "doc_id", F.expr("begins[n]").alias("begin")))
    several = (paragraphs.groupBy("whole").agg(F.min(F.struct("doc_id", "begin")).alias("source"), F.max("doc_id").alias("last"), F.count("*").alias("held"))
               .filter("last > source.doc_id").drop("last"))
    return stored(_joined(paragraphs, stored(several, "several"), "whole", "held")
                  .select("doc_id", "begin", F.col("source.doc_id").alias("source_id"), (F.col("begin") - F.col("source.begin")).alias("shift"), "held"), "whole")


def _stretches(read: DataFrame, paragraphs: DataFrame, least: int) -> DataFrame:
    """Codes and places of all stretches of ``least`` words around ``paragraphs``."""

    def start():
        def compute(batch: pa.RecordBatch) -> list:
            places, keys = [], []
            for words, begins in zip(batch.column("words"), batch.column("begins"), strict=True):
                codes = np.frombuffer(words.as_buffer(), "<u2").astype(np.uint64)
                n = max(0, len(codes) - least + 1)
                # a stretch around a paragraph begins at most this far before it
                near = np.zeros(len(codes) + 1, np.int64)
                begin = begins.values.to_numpy()
                begin = begin[begin < len(codes)]
                np.add.at(near, np.maximum(begin - (least - PARAGRAPH), 0), 1)
                np.add.at(near, begin + 1, -1)
                at = np.flatnonzero(np.cumsum(near)[:n] > 0)
                code = np.zeros(n, np.uint64)
                for k in range(least):
                    code = code * np.uint64(_BANDS) + codes[k:k + n]
                places.append(at.astype(np.int32))
                keys.append(mixed(code[at]).view(np.int64))
            return [places, keys]

        return compute

    begins = paragraphs.groupBy("doc_id").agg(F.collect_set("begin").alias("begins"))
    return stored(add_columns(read.select("doc_id", "words").join(begins, "doc_id"), "places array<int>, keys array<long>", start)
                  .select("doc_id", "places", "keys"), "stretches")


def _shared(found: DataFrame) -> DataFrame:
    """Each place of ``found`` whose key several documents have, with the earliest, how far it is shifted there, and how many have it."""
    places = found.select("doc_id", "places", F.posexplode("keys").alias("n", "key")).select("key", "doc_id", F.expr("places[n]").alias("place"))
    shared = stored(places.groupBy("key").agg(F.min(F.struct("doc_id", "place")).alias("source"), F.max("doc_id").alias("last"), F.count("*").alias("held"))
                    .filter("last > source.doc_id")
                    .select("key", F.col("source.doc_id").alias("source_id"), F.col("source.place").alias("source_place"), "held"), "shared")
    return (places.join(shared, "key")
            .select("doc_id", "place", "source_id", (F.col("place") - F.col("source_place")).alias("shift"), "key", "held"))


def _long_runs(found: DataFrame, least: int) -> DataFrame:
    """Runs of ``least`` words from each place of ``found`` whose key an earlier document has, and their places there."""
    return (_shared(found).filter("doc_id > source_id")
            .select("doc_id", "source_id", "shift", F.col("place").alias("low"), (F.col("place") + least - SHINGLE).alias("high")))


def _spanning(likes: DataFrame, passages: DataFrame, least: int) -> DataFrame:
    """Codes of pairs of MinHash values that many places have, outside ``passages`` and about ``least`` words apart."""

    def start():
        def compute(batch: pa.RecordBatch) -> list:
            places, keys = [], []
            for held, spans in zip(batch.column("held"), batch.column("spans"), strict=True):
                place, key = (held.values.field(k).to_numpy() for k in range(2))
                for span in spans.as_py() or ():
                    outside = (place < span["first"]) | (place >= span["first"] + span["words"])
                    place, key = place[outside], key[outside]
                order = np.lexsort((key, place))
                place, key = place[order], key[order].view(np.uint64)
                low, high = (np.searchsorted(place, place + apart) for apart in (2 * least // 3, least + WITHIN))
                first = np.repeat(np.arange(len(place)), high - low)
                second = np.arange(len(first)) - np.repeat(np.cumsum(high - low) - high, high - low)
                places.append(place[first])
                keys.append(mixed(mixed(key[first]) ^ key[second]).view(np.int64))
            return [places, keys]

        return compute

    held = likes.filter("held > 2").groupBy("doc_id").agg(F.collect_set(F.struct("place", "key")).alias("held"))
    spans = passages.groupBy("doc_id").agg(F.collect_set(F.struct("first", "words")).alias("spans"))
    return stored(add_columns(held.join(spans, "doc_id", "left"), "places array<int>, keys array<long>", start)
                  .select("doc_id", "places", "keys"), "spanning")


def _shingles(codes: np.ndarray) -> np.ndarray:
    codes, step = codes.astype(np.uint64), np.uint64(_BANDS)
    if len(codes) < SHINGLE:
        return codes[:0]
    shingle = codes[:len(codes) - SHINGLE + 1]
    for k in range(1, SHINGLE):
        shingle = shingle * step + codes[k:k + len(shingle)]
    return shingle


def _found(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` are in the sorted array ``among``, and where."""
    if not len(among):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return among[at] == values, at


def _alike(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two passages, given their shingles."""
    a, b = np.sort(a), np.sort(b)
    new = [np.append(True, x[1:] != x[:-1])[:len(x)] for x in (a, b)]
    shared, size = int((_found(a, b)[0] & new[0]).sum()), int(new[0].sum() + new[1].sum())
    return shared / max(1, size - shared)


def _equal(own: np.ndarray, other: np.ndarray, shift: int) -> list[tuple[int, int, int]]:
    """Size and both places of the stretches of a shingle or more that are equal ``shift`` words apart."""
    a, b = max(shift, 0), max(-shift, 0)
    n = max(0, min(len(own) - a, len(other) - b))
    same = np.zeros(n + 2, bool)
    np.equal(own[a:a + n], other[b:b + n], out=same[1:-1])
    edge = np.flatnonzero(same[1:] != same[:-1]).tolist()
    return [(end - at, a + at, b + at) for at, end in zip(edge[::2], edge[1::2], strict=True) if end - at >= SHINGLE]


def _aligned(own: np.ndarray, other: np.ndarray, shingles: list[np.ndarray], found: list[tuple[int, int, int]]) -> np.ndarray:
    """Equal stretches in the order of both passages, the longest first choice: ``found`` and those with other shifts."""
    once = []
    for values in shingles:
        order = np.argsort(values)
        values = values[order]
        new = np.append(True, values[1:] != values[:-1])[:len(values)]
        single = new & np.append(new[1:], True)[:len(values)]
        once.append((values[single], order[single]))
    both, at = _found(once[0][0], once[1][0])
    stretches = set(found)
    for shift in set((once[0][1][both] - once[1][1][at[both]]).tolist()):
        stretches.update(_equal(own, other, shift))
    chain: list[tuple[int, int, int]] = []
    for n, a, b in sorted(stretches, key=lambda s: (-s[0], s[1:])):
        at = bisect(chain, (a, b, n))
        # words that both neighbours could have go to the longer one
        if at:
            before = chain[at - 1]
            cut = max(0, before[0] + before[2] - a, before[1] + before[2] - b)
            n, a, b = n - cut, a + cut, b + cut
        if at < len(chain):
            n -= max(0, a + n - chain[at][0], b + n - chain[at][1])
        if n >= SHINGLE:
            chain.insert(at, (a, b, n))
    return np.array(chain, np.int64).reshape(-1, 3)


def _same(own: np.ndarray, other: np.ndarray, shift: int, least: int, similarity: float) -> set[tuple[int, int]]:
    """Stretches of at least ``least`` words of ``own`` that ``other`` has too, most of it ``shift`` words before.

    Equal stretches are joined over changed, added and missing words as far as the
    whole is similar enough; those of ``least`` words count in any case.
    """
    found = _equal(own, other, shift)
    out = {(a, a + n) for n, a, _ in found if n >= least}
    if found and found[0][0] == len(own):
        return out  # nothing is left to join
    mine, theirs = shingles = [_shingles(own), _shingles(other)]
    common = int(_found(mine, np.sort(theirs))[0].sum())
    if common < 2 * similarity / (1 + similarity) * (least - SHINGLE + 1) - 1e-6:
        return out  # too few for two similar passages of the least length
    alone = common == sum(n - SHINGLE + 1 for n, _, _ in found)
    a, b, n = (np.array([(a, b, n) for n, a, b in found]) if alone else _aligned(own, other, shingles, found)).T
    shared = np.concatenate([[0], np.cumsum(n - SHINGLE + 1)])
    ends, their_ends, reached = a + n, b + n, 0
    for i in range(len(a)):
        if ends[-1] <= reached or ends[-1] - a[i] < least:
            break
        size, their_size = ends[i:] - a[i], their_ends[i:] - b[i]
        both = shared[i + 1:] - shared[i]
        fits = both >= similarity * (size + their_size - 2 * (SHINGLE - 1) - both)
        for j in np.flatnonzero(fits & (np.minimum(size, their_size) >= least))[::-1].tolist():
            end = int(ends[i + j])
            if end <= reached:
                break
            # a single stretch is the same in both
            if j == 0 or _alike(mine[a[i]:end - SHINGLE + 1], theirs[b[i]:their_ends[i + j] - SHINGLE + 1]) >= similarity:
                out.add((int(a[i]), end))
                reached = end
                break
    return out


def _widest(spans: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans that aren't inside another."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans, key=lambda s: (s[0], -s[1])):
        if not out or b > out[-1][1]:
            out.append((a, b))
    return out


def _compared(read: DataFrame, runs: DataFrame, least: int, similarity: float) -> DataFrame:
    """Passages found around ``runs``, which name a stretch of a document and where an earlier one may have it."""
    runs = (runs.groupBy("doc_id", "source_id", "shift")
            .agg(F.min("low").alias("low"), F.max("high").alias("high")))
    # both documents' words around the run, wide enough for a passage with words added or missing
    around = 2 * least
    runs = (runs.withColumn("start", F.greatest(F.col("low") - around, F.lit(0)))
            .withColumn("their_start", F.greatest(F.col("low") - F.col("shift") - around, F.lit(0)))
            .withColumn("stop", F.col("high") + SHINGLE + around))
    # in one row for each pair of documents, with as many runs as the later one has words at most
    pairs = stored(runs.groupBy("doc_id", "source_id").agg(F.collect_list(F.struct("start", "their_start", "shift", "stop")).alias("runs")), "runs")
    part = f"transform(runs, r -> substring(words, {CODE} * r.{{0}} + 1, {CODE} * (r.stop - {{1}} - r.{{0}})))"
    theirs = read.select(F.col("doc_id").alias("source_id"), "words")
    pairs = (pairs.join(theirs, "source_id").withColumn("other", F.expr(part.format("their_start", "r.shift"))).drop("words")
             .join(read.select("doc_id", "text_code", "words"), "doc_id").withColumn("own", F.expr(part.format("start", "0"))).drop("words"))

    def compare():
        def compute(batch: pa.RecordBatch) -> list:
            found = []
            for owns, others, runs in zip(*(batch.column(c) for c in ("own", "other", "runs")), strict=True):
                passages = set()
                for own, other, run in zip(owns.values, others.values, runs.as_py(), strict=True):
                    own, other = np.frombuffer(own.as_buffer(), "<u2"), np.frombuffer(other.as_buffer(), "<u2")
                    at = run["start"]
                    passages.update((at + a, at + b) for a, b in _same(own, other, run["shift"] - at + run["their_start"], least, similarity))
                found.append([{"first": a, "words": b - a} for a, b in _widest(passages)])
            return [found]

        return compute

    return stored(add_columns(pairs.select("doc_id", "text_code", "source_id", "runs", "own", "other"),
                              "found array<struct<first:int,words:int>>", compare)
                  .select("doc_id", "text_code", "source_id", F.inline("found")).distinct(), "passages")


def repeated_passages(docs: DataFrame, least: int = 50, similarity: float = 0.8, recall: float = 0.95) -> DataFrame:
    """Passages of ``least`` words or more that an earlier document has too.

    One row for each: ``doc_id``, ``text_code`` (XXH64 of the text), ``first`` and
    ``words`` (where it begins and its length, in words), ``source_id`` (the document
    with a smaller doc_id that has it) and ``component_id`` (the smallest doc_id
    among documents connected by shared passages).  Removing them all leaves one
    copy of each.  Rows with the same doc_id aren't compared with each other; rows
    without doc_id or text are left out.
    """
    read = stored(_read(docs, bands_for(similarity, recall)), "paragraphs")
    likes = stored(_shared(read), "likes")
    earlier = likes.filter("doc_id > source_id").select("doc_id", "place", "source_id", "shift").distinct()
    # of several earlier documents with a paragraph's like, the one that has most of the document
    together = F.count("*").over(Window.partitionBy("doc_id", "source_id", "shift"))
    runs = (earlier.withColumn("together", together).groupBy("doc_id", "place")
            .agg(F.max(F.struct("together", (-F.col("source_id")).alias("earliest"), "shift")).alias("best"))
            .select("doc_id", (-F.col("best.earliest")).alias("source_id"), F.col("best.shift").alias("shift"),
                    F.col("place").alias("low"), F.col("place").alias("high")))
    # a paragraph in two places has one source; where more have it, only longer stretches show which has the passage
    whole = _whole_paragraphs(read)
    once = whole.filter("held = 2 and doc_id > source_id").select("doc_id", "source_id", "shift", F.col("begin").alias("low"), F.col("begin").alias("high"))
    longer = _long_runs(_stretches(read, whole.filter("held > 2"), least), least)
    passages = _compared(read, runs.unionByName(once).unionByName(longer), least, similarity)
    changed = _compared(read, _long_runs(_spanning(likes, passages, least), least), least, similarity)
    passages = passages.union(changed).distinct()
    roots = connected_components(passages.select(F.col("doc_id").alias("a"), F.col("source_id").alias("b")))
    return passages.join(roots.select(F.col("node").alias("doc_id"), F.col("root").alias("component_id")), "doc_id")


def without_repeats(docs: DataFrame, least: int = 50, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the words of their :func:`repeated_passages`; texts with no word left go.

    Texts without such a passage stay as they are, null and empty ones too.
    """
    spans = (repeated_passages(docs, least, similarity).groupBy(F.col("doc_id").alias("_id"), F.col("text_code").alias("_code"))
             .agg(F.collect_set(F.struct("first", "words")).alias("_spans")))
    joined = docs.join(spans, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_code")), "left").drop("_id", "_code")

    def start():
        def compute(batch: pa.RecordBatch) -> list:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("_spans"), strict=True):
                out.append(_cut(text.as_py(), spans.as_py()) if spans.is_valid else text.as_py())
            return [out]

        return compute

    cut = add_columns(joined, "text string", start)
    return cut.filter(r"_spans is null or text rlike '[^\\x20\\x09-\\x0D]'").select(*docs.columns)


def _cut(text: str, spans: list[dict]) -> str:
    words = Words(next(text_slices(pa.array([text]))), WHITE_SPACE)
    data, kept, at = text.encode(), [], 0
    for first, count in sorted((s["first"], s["words"]) for s in spans):
        begin, end = int(words.start[first]), int(words.stop[first + count - 1])
        kept.append(data[at:max(at, begin)])
        at = max(at, end)
    return b"".join([*kept, data[at:]]).decode()
