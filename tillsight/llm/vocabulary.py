"""Token ids of the distinct strings in many texts."""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Callable
from itertools import chain

import numpy as np

#: Distinct strings that a Python worker remembers; beyond that it starts anew.
REMEMBERED = 1_000_000
_SHELF = "tillsight_worker_memory"


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def special_strings(path: str) -> list[bytes]:
    """Strings that the tokenizers library takes for tokens of their own wherever a text has them."""
    from tokenizers import Tokenizer

    return [t.content.encode() for t in Tokenizer.from_file(path).get_added_tokens_decoder().values()]


class Lexicon:
    """Ids of distinct strings, each encoded once and found again by its code."""

    def __init__(self, encode: Callable[[list[str]], list]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.codes, self.place = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.end, self.ids = np.zeros(1, np.int64), np.empty(0, np.uint16)

    def find(self, codes: np.ndarray, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Place of each span ``data[start:stop]`` with its code among all strings known."""
        distinct, first, turn = np.unique(codes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.codes, distinct)
        new = self.codes[np.minimum(at, len(self.codes) - 1)] != distinct if len(self.codes) else np.ones(len(distinct), bool)
        if len(self.codes) + new.sum() > REMEMBERED and len(self.codes):
            self._clear()
            return self.find(codes, data, start, stop)
        if new.any():
            raw, spans = data.tobytes(), first[new]
            found = self.encode([raw[a:b].decode() for a, b in zip(start[spans].tolist(), stop[spans].tolist(), strict=True)])
            size = np.fromiter(map(len, found), np.int64, len(found))
            self.codes = np.insert(self.codes, at[new], distinct[new])
            self.place = np.insert(self.place, at[new], len(self.end) - 1 + np.arange(len(found)))
            ids = np.fromiter(chain.from_iterable(found), np.uint32, size.sum())
            self.ids = np.concatenate([self.ids, ids.astype(np.uint16) if ids.max(initial=0) < 1 << 16 else ids])
            self.end = np.concatenate([self.end, self.end[-1] + np.cumsum(size)])
            at = np.searchsorted(self.codes, distinct)
        return self.place[at][turn]

    def sizes(self, places: np.ndarray) -> np.ndarray:
        return self.end[places + 1] - self.end[places]

    def tokens(self, places: np.ndarray) -> np.ndarray:
        """Ids of the strings at ``places`` in a row."""
        size = self.sizes(places)
        stop = np.cumsum(size)
        return self.ids[np.repeat(self.end[places] - stop + size, size) + np.arange(stop[-1] if len(stop) else 0)]


def with_tokenizer(path: str) -> Callable[[list[str]], list]:
    """Encodes strings one by one, as the tokenizers library does each by itself.

    A plain ASCII word is one pre-token, so it goes to the model at once.  The
    others go through the library in one text with a special token between them,
    which costs a fraction of a call for each.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    mark, special = next(((t.content, i) for i, t in tokenizer.get_added_tokens_decoder().items() if t.special), ("", -1))
    lowers = bool(tokenizer.normalizer) and tokenizer.normalizer.normalize_str("A") == "a"
    space = tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
    model = tokenizer.model

    def plain(string: str) -> list[int] | None:
        word = string.removeprefix(" ")
        if not (word.isascii() and word.isalpha()):
            return None
        return [t.id for t in model.tokenize((space if word != string else "") + (word.lower() if lowers else word))]

    def encode(strings: list[str]) -> list:
        found = [plain(s) for s in strings]
        together = [i for i, s in enumerate(strings) if found[i] is None and mark and mark[0] not in s]
        for at in range(0, len(together), 1000):
            part = together[at:at + 1000]
            text = mark + mark.join([strings[i] for i in part]) + mark
            ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)
            marks = np.flatnonzero(ids == special).tolist()
            for i, a, b in zip(part, marks[:-1], marks[1:], strict=True):
                found[i] = ids[a + 1:b]
        alone = [i for i, ids in enumerate(found) if ids is None]
        for i, one in zip(alone, tokenizer.encode_batch([strings[i] for i in alone], add_special_tokens=False), strict=True):
            found[i] = one.ids
        return found

    return encode


def worker_memory(key: tuple[str, str], make: Callable[[], object]) -> object:
    """What ``make`` returned for a vocabulary file and a purpose, kept for the next tasks of this Python worker.

    A worker remembers one file at a time, so that jobs with different
    vocabularies don't add up in its memory.
    """
    shelf = vars(sys.modules.setdefault(_SHELF, types.ModuleType(_SHELF))).setdefault("kept", {})
    if any(path != key[0] for path, _ in shelf):
        shelf.clear()
    if key not in shelf:
        shelf[key] = make()
    return shelf[key]


def worker_lexicon(path: str, encoder: Callable[[str], Callable[[list[str]], list]] = with_tokenizer) -> Lexicon:
    """The lexicon of a vocabulary file, shared by all tasks that a Python worker runs one after another."""
    return worker_memory((path, "lexicon"), lambda: Lexicon(encoder(path)))
