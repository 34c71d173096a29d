"""Token counts of documents without their token ids.

A byte-level BPE never merges across pre-tokens, so a text has as many tokens as
its pre-tokens together.  Words with the space before them, and what white space
is left between them, are such units.  Each distinct one is encoded once; every
document's units are joined to those counts and summed.  The join happens beside
the text, so nothing is shuffled.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.llm.batches import Texts, add_columns, text_slices
from tillsight.llm.vocabulary import Lexicon, special_strings, vocabulary_file, worker_lexicon
from tillsight.llm.words import WHITE_SPACE, Words, span_codes

#: First bytes of white space beyond ASCII, and control characters that some call white space.
_MAYBE_SPACE = np.isin(np.arange(256), [0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3])
_OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def _units(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and last byte of each unit that is tokenized by itself.

    A word takes a space right before it along.  The white space left before it
    is one unit, unless it ends in something else than a space: then that
    character is one of its own.  White space at the end of a text is one unit.
    """
    words = Words(texts, WHITE_SPACE, lower=False, marks_apart=True)
    data, begin = texts.data, texts.offsets
    fresh = np.isin(words.start, begin)
    spaced = np.zeros(len(words.start), bool)
    spaced[~fresh] = data[words.start[~fresh] - 1] == 32
    start = words.start - spaced
    after = np.concatenate([[0], words.stop[:-1]])[:len(start)]
    after = np.maximum(after, begin[words.row])
    gap = start > after
    single = gap & ~spaced
    longer = start - single > after
    filled = words.count > 0
    tail = begin[:-1].copy()
    tail[filled] = words.stop[words.first[1:][filled] - 1]
    ending = tail < begin[1:]
    rows = (words.row, words.row[single], words.row[longer], np.flatnonzero(ending))
    firsts = (start, start[single] - 1, after[longer], tail[ending])
    lasts = (words.stop, start[single], (start - single)[longer], begin[1:][ending])
    return np.concatenate(rows), np.concatenate(firsts), np.concatenate(lasts)


def _counts(texts: Texts, lexicon: Lexicon, specials: list[bytes]) -> np.ndarray:
    row, start, stop = _units(texts)
    units = lexicon.sizes(lexicon.find(span_codes(texts.data, start, stop), texts.data, start, stop))
    total = np.bincount(row, units, len(texts)).astype(np.int64)
    # special tokens and other white space reach over these units, so such a text is one unit
    odd = texts.sums(_MAYBE_SPACE[texts.data]) > 0
    if any(s in texts.data.tobytes() for s in specials):
        odd[:] = True
    for i in np.flatnonzero(odd):
        data = texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes()
        if any(s in data for s in specials) or _OTHER_SPACE.search(data.decode()):
            total[i] = len(lexicon.encode([data.decode()])[0])
    return total


def token_counts(docs: DataFrame, vocabulary: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` and ``n_tokens`` of each whole text; a null text has none.

    ``vocabulary`` is a byte-level BPE file of the tokenizers library.  Its
    special tokens count as one token wherever a text spells them, which is that
    library's default.
    """

    def start():
        path = vocabulary_file(vocabulary, folder)
        lexicon, specials = worker_lexicon(path), special_strings(path)

        def compute(batch: pa.RecordBatch) -> list:
            sizes, tokens = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for texts in text_slices(batch.column("text")):
                sizes.append(np.diff(texts.offsets))
                tokens.append(_counts(texts, lexicon, specials))
            return [pa.array(np.concatenate(sizes)), pa.array(np.concatenate(tokens))]

        return compute

    return add_columns(docs, "n_bytes long, n_tokens long", start)
