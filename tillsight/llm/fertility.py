"""Quality rules: text statistics, and how well a public vocabulary fits a text.

Text that a vocabulary was made for takes few tokens, hardly ever falls back to
single bytes and spreads over many tokens.  What is usual differs by language,
so each language gets its own bands around the quartiles of all its documents.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import Texts, add_columns, text_slices
from tillsight.llm.stored import stored
from tillsight.llm.vocabulary import Lexicon, vocabulary_file, worker_lexicon
from tillsight.llm.words import WHITE_SPACE, Words, mixed, span_codes

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["chars_per_token", "byte_share", "entropy"]
#: Most groups whose bands every task gets; more are joined by a shuffle.
BROADCAST = 2_000
#: Letters' scripts by the first byte of their UTF-8 form; 0 for other characters.
_SCRIPT = np.zeros(256, np.int64)
for _number, _bytes in enumerate([[*range(65, 91), *range(97, 123), *range(0xC3, 0xCB)], [0xCD, 0xCE, 0xCF], range(0xD0, 0xD4), [0xD4, 0xD5],
                                  [0xD6, 0xD7], range(0xD8, 0xDC), range(0xE3, 0xEA), range(0xEA, 0xEE)], 1):
    _SCRIPT[list(_bytes)] = _number
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _with_pieces(path: str) -> Callable[[list[str]], list]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=path)
    return lambda strings: processor.encode(strings, num_threads=1)


def _byte_pieces(path: str) -> np.ndarray:
    """Which ids stand for single bytes."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=path)
    return np.array([processor.is_byte(i) for i in range(processor.vocab_size())])


def _again(row: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of a text, how often the text has it, and whether it isn't the first."""
    with np.errstate(over="ignore"):
        key = mixed(code + mixed(row.astype(np.uint64) + np.uint64(1)))
    _, first, turn, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(key), bool)
    later[first] = False
    return count[turn], later


def _statistics(texts: Texts, words: Words) -> list[np.ndarray]:
    n, data = len(texts), texts.data
    chars = texts.sums(words.within & (data & 0xC0 != 0x80))
    # lines: a text's first byte or one after a line feed, up to the next line feed or the text's end
    feed = np.flatnonzero(data == 10)
    filled = np.flatnonzero(np.diff(texts.offsets))
    start = np.sort(np.concatenate([texts.offsets[filled], feed + 1]))
    stop = np.sort(np.concatenate([texts.offsets[filled + 1], feed]))
    worded = np.searchsorted(words.start, stop) > np.searchsorted(words.start, start)
    start, stop = start[worded], stop[worded]
    row = np.searchsorted(texts.offsets, start, "right") - 1
    _, later = _again(row, span_codes(data, start, stop))
    lines = np.bincount(row[later], minlength=n)
    place, code = words.runs(5)
    repeated = place[_again(words.row[place], code)[0] > 1]
    change = np.zeros(len(words.row) + 1, np.int64)
    change[repeated] += 1
    change[repeated + 5] -= 1
    covered = np.cumsum(change[:-1]) > 0
    return [words.count, chars, texts.sums(_SYMBOL[data]), lines, np.bincount(words.row[covered], minlength=n)]


def _scripts(texts: Texts) -> np.ndarray:
    """Number of the script that most letters of each text have; 0 without letters."""
    script = _SCRIPT[texts.data]
    # the scripts of South and Southeast Asia have 128 characters each, which the second byte tells apart
    at = np.flatnonzero((texts.data == 0xE0) | (texts.data == 0xE1))
    script[at] = 32 * (texts.data[at] - np.int64(0xDF)) + (texts.data[at + 1] >> 1) % 32
    row = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    count = np.bincount(row * 96 + script, minlength=96 * len(texts)).reshape(-1, 96)
    count[:, 0] = 0
    return count.argmax(axis=1)


def _fit(words: Words, lexicon: Lexicon, single: np.ndarray, chars: np.ndarray) -> list[np.ndarray]:
    """Characters per token, share of byte tokens and entropy (bits) of each text's tokens."""
    n = len(words.count)
    places = lexicon.find(words.code, words.data, words.start, words.stop)
    ids = lexicon.tokens(places).astype(np.int64)
    row = np.repeat(words.row, lexicon.sizes(places))
    total = np.maximum(np.bincount(row, minlength=n), 1)
    key, count = np.unique(row * len(single) + ids, return_counts=True)
    parts = np.bincount(key // len(single), count * np.log2(count), n)
    return [chars / total, np.bincount(row, single[ids], n) / total, np.maximum(np.log2(total) - parts / total, 0)]


def text_measures(docs: DataFrame, vocabulary: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """``docs`` with word and line statistics of each whole text, its ``script`` and how ``vocabulary`` fits it.

    ``n_dup_lines`` counts lines with a word that equal an earlier one;
    ``n_repeat_words`` counts words inside five-word windows that the text has
    twice or more.  A null text has no words, and 0 for all measures.
    ``vocabulary`` is a sentencepiece model.
    """

    def start():
        path = vocabulary_file(vocabulary, folder)
        lexicon, single = worker_lexicon(path, _with_pieces), _byte_pieces(path)

        def compute(batch: pa.RecordBatch) -> list:
            out = [[np.empty(0)] for _ in [*BASE, "script", *MEASURES]]
            for texts in text_slices(batch.column("text")):
                words = Words(texts, WHITE_SPACE, lower=False)
                base = _statistics(texts, words)
                for column, values in zip(out, base + [_scripts(texts)] + _fit(words, lexicon, single, base[1]), strict=True):
                    column.append(values)
            return [pa.array(np.concatenate(c).astype(np.int64 if i <= len(BASE) else float)) for i, c in enumerate(out)]

        return compute

    return add_columns(docs, ", ".join([f"{c} long" for c in [*BASE, "script"]] + [f"{c} double" for c in MEASURES]), start)


def quality_rules(docs: DataFrame, group: str = "lang", width: float = 3.0, least: int = 30,
                  vocabulary: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """``docs`` without its text, with :func:`text_measures`, ``base_failed``, ``misfits`` and ``kept``.

    ``base_failed``: fewer than ten words, or over a fifth of them repeated.
    ``misfits`` names the measures outside the document's bands, which reach
    ``width`` times the distance between the quartiles beyond them.  Measures
    spread less and entropy rises the longer a text is, so each ``group`` has
    bands for every doubling of the number of words, taken over all documents that
    pass the base rules.  Where fewer than ``least`` such documents have a size, the
    group's nearest size with enough counts, else all its sizes together.  A group
    with fewer documents than that, or none, has the bands of its script.
    """
    measured = stored(text_measures(docs, vocabulary, folder).drop("text")
                      .withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
                      .withColumn("size_class", F.expr("int(log2(n_words + 1))")), "measures")
    return _judged(measured, group, width, least).drop("size_class", "script")


def _judged(measured: DataFrame, group: str, width: float, least: int) -> DataFrame:
    """``measured`` with ``misfits`` and ``kept``."""
    quartiles = F.struct(*(F.percentile_approx(c, [0.25, 0.75], 10000).alias(c) for c in MEASURES))
    sound = measured.filter("not base_failed")

    def bands(by: str, name: str) -> DataFrame:
        sizes = (sound.groupBy(F.col(by).alias(f"{name}_by"), "size_class").agg(quartiles.alias("band"), F.count("*").alias("n"))
                 .groupBy(f"{name}_by").agg(F.collect_list(F.struct("size_class", "band", "n")).alias(f"{name}_sizes")))
        every = (sound.groupBy(F.col(by).alias(f"{name}_by"))
                 .agg(F.struct(F.round(F.avg("size_class")).cast("int").alias("size_class"), quartiles.alias("band"), F.count("*").alias("n")).alias(f"{name}_every")))
        return sizes.join(every, f"{name}_by")

    def nearest(name: str) -> F.Column:
        enough = F.filter(f"{name}_sizes", lambda s: s["n"] >= least)
        return F.array_min(F.transform(enough, lambda s: F.struct(F.abs(s["size_class"] - F.col("size_class")).alias("far"), s.alias("of"))))["of"]

    own = bands(group, "_own")
    if measured.select(group).distinct().limit(BROADCAST + 1).count() <= BROADCAST:
        own = F.broadcast(own)
    joined = (measured.join(own, F.col(group) == F.col("_own_by"), "left")
              .join(F.broadcast(bands("script", "_script")), F.col("script") == F.col("_script_by"), "left")
              .withColumn("_band", F.coalesce(nearest("_own"), F.when(F.col("_own_every.n") >= least, F.col("_own_every")),
                                              nearest("_script"), F.col("_script_every"))))
    doublings = F.col("size_class") - F.col("_band.size_class")

    def outside(measure: str) -> F.Column:
        band = F.col("_band.band")[measure]
        # means of shorter texts spread more, by the square root of the length
        slack = F.greatest(band[1] - band[0], F.lit(0.01)) * width * F.pow(F.lit(2.0), F.greatest(-doublings, F.lit(0)) / 2)
        # twice the text has one bit of entropy more at most
        more, less = (F.greatest(doublings, F.lit(0)), F.greatest(-doublings, F.lit(0))) if measure == "entropy" else (F.lit(0), F.lit(0))
        return F.when((F.col(measure) < band[0] - slack - less) | (F.col(measure) > band[1] + slack + more), F.lit(measure))

    misfits = F.filter(F.array(*(outside(c) for c in MEASURES)), lambda m: m.isNotNull())
    return (joined.withColumn("misfits", misfits).withColumn("kept", ~F.col("base_failed") & (F.size("misfits") == 0))
            .drop("_own_by", "_own_sizes", "_own_every", "_script_by", "_script_sizes", "_script_every", "_band"))
