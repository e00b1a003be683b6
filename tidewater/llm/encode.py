"""Token ids of whole texts: each distinct piece of text is encoded once per task.

Pre-tokenizers never join what stands before white space with what follows it, nor an ASCII
letter with an ASCII mark after it. Texts are cut there, the tokenizer sees each distinct
piece once, and its ids are laid out for every place where the piece occurs. A text gets the
ids that encoding it whole would give, in a fraction of the time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from tidewater.llm.words import EXACT, SPACE, slices, span_hashes, text_bytes

#: Distinct pieces whose ids a Python worker remembers between batches (about 50 MB).
REMEMBERED = 1 << 21

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_MARK = np.zeros(256, bool)
_MARK[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True
_MARK_BEFORE_LETTER = _MARK.copy()
_MARK_BEFORE_LETTER[ord("'")] = False  # contractions ('s, 're) are one token

#: The last two UTF-8 bytes of white space outside ASCII, which can be one token with the white space after it.
_WIDE_SPACE = np.zeros(1 << 16, bool)
_WIDE_SPACE[[int.from_bytes(chr(c).encode()[-2:], "big") for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]] = True

_PLAIN_WORD = re.compile(" [A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")

#: Byte-level vocabularies write visible bytes as themselves and the others, in order, as letters from U+0100.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(sorted({*range(256)} - {*_VISIBLE}))}


def _piece_starts(part: np.ndarray, edges: np.ndarray, marks: bool) -> np.ndarray:
    """Where the pieces of one slice start; ``edges`` are the starts of texts in it."""
    space = SPACE[part]
    cut = np.zeros(len(part), bool)
    cut[1:] = space[1:] & ~space[:-1]
    if marks:
        cut[1:] |= _LETTER[part[:-1]] & _MARK[part[1:]]
        cut[1:] |= _MARK_BEFORE_LETTER[part[:-1]] & _LETTER[part[1:]]
    at = np.flatnonzero(cut)
    before = part[at - 1].astype(np.int64) | part[np.maximum(at - 2, 0)].astype(np.int64) << 8
    cut[at[_WIDE_SPACE[before]]] = False
    cut[:1] = True
    cut[edges] = True
    return np.flatnonzero(cut)


class Encoder:
    """A tokenizer file, with the ids of the pieces met so far."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        special = self.tokenizer.get_added_tokens_decoder()
        self.separator_id = next((k for k, v in special.items() if v.special and not (v.lstrip or v.rstrip or v.normalized)), None)
        self.separator = special[self.separator_id].content if self.separator_id is not None else None
        self.spell = self._spelling()
        self.special = [v.content.encode() for v in special.values()]
        self._forget()

    def _forget(self) -> None:
        self.keys, self.starts, self.counts, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, self.dtype)

    def _spelling(self) -> Callable[[str], str] | None:
        """How the tokenizer's model spells a piece of one space and letters, if it is a way known here.

        With it, such pieces go straight to the model, past the costly steps before it.
        """
        probes = [" The", " zebras", " Stra\u00dfe", " \u00c9T\u00c9", " na\u00efve", " x", " \u00ff\u00f8"]
        for spell in (lambda x: x, lambda x: x[1:], lambda x: x[1:].lower()):
            def as_bytes(x: str, spell: Callable[[str], str] = spell) -> str:
                return spell(x).encode().decode("latin-1").translate(_BYTE_LETTERS)

            if all([t.id for t in self.tokenizer.model.tokenize(as_bytes(x))] == self.tokenizer.encode(x, add_special_tokens=False).ids for x in probes):
                return as_bytes
        return None

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces of one space and letters: all of them in a row, and how many each has."""
        model, spell = self.tokenizer.model, self.spell
        each = [[t.id for t in model.tokenize(spell(x))] for x in words]
        return np.fromiter(chain.from_iterable(each), self.dtype), np.fromiter(map(len, each), np.int64, len(each))

    def _encode_apart(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of any pieces, kept apart by a special token or, if one holds it, encoded one by one."""
        if self.separator is not None:
            text = self.separator.join(pieces)
            if text.count(self.separator) == len(pieces) - 1:
                ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int64)
                ends = np.flatnonzero(ids == self.separator_id)
                return ids[ids != self.separator_id], np.diff(ends, prepend=-1, append=len(ids)) - 1
        each = [x.ids for x in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]
        return np.array([x for y in each for x in y], np.int64), np.array(list(map(len, each)), np.int64)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Remember the ids of new pieces."""
        words = np.array([self.spell is not None and _PLAIN_WORD.fullmatch(x) is not None for x in pieces], bool)
        found = []
        for chosen, encode in ((words, self._encode_words), (~words, self._encode_apart)):
            places = np.flatnonzero(chosen)
            for i in range(0, len(places), 2000):
                some = places[i : i + 2000]
                found.append((some, *encode([pieces[k] for k in some.tolist()])))
        hashes = hashes[np.concatenate([x[0] for x in found])]
        ids = np.concatenate([x[1] for x in found]).astype(self.dtype)
        counts = np.concatenate([x[2] for x in found])
        starts = len(self.ids) + np.cumsum(counts) - counts
        keys = np.concatenate([self.keys, hashes])
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.concatenate([self.ids, ids])
        self.starts, self.counts = np.concatenate([self.starts, starts])[order], np.concatenate([self.counts, counts])[order]

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(hashes), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)] == hashes

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by ``end_id``, and each text's range.

        Text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``; a null or empty text has the end id alone.
        """
        data, bounds = text_bytes(texts)
        marks = not any(data[a:b].tobytes().find(x) >= 0 for a, b in slices(data, bounds) for x in self.special)
        starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for at, to in slices(data, bounds):
            edges = bounds[np.searchsorted(bounds, at, "left") : np.searchsorted(bounds, to, "left")] - at
            begin = _piece_starts(data[at:to], edges, marks)
            hashes.append(span_hashes(data[at:to], begin, np.append(begin[1:], to - at), EXACT))
            starts.append(begin + at)
        starts, which = np.concatenate(starts), np.concatenate(hashes)
        which, distinct = pd.factorize(which)
        new = np.flatnonzero(~self._known(distinct))
        if len(self.keys) + len(new) > REMEMBERED:
            self._forget()
            new = np.arange(len(distinct))
        if len(new):
            first = np.zeros(len(distinct), np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            ends = np.append(starts[1:], bounds[-1])
            self._learn(distinct[new], [data[a:b].tobytes().decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)])
        place = np.searchsorted(self.keys, distinct)
        begin, count = np.append(self.starts[place], 0), np.append(self.counts[place], 1)
        source = np.append(self.ids, self.dtype.type(end_id))
        begin[-1] = len(source) - 1
        text_ends = np.searchsorted(starts, bounds[1:], "left")
        which = np.insert(which, text_ends, len(distinct))  # the end id, as one more piece of each text
        counts = count[which]
        tokens = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(tokens[-1], self.dtype)
        for i in range(0, len(which), 1 << 18):
            some = counts[i : i + (1 << 18)]
            a, b = tokens[i], tokens[min(i + (1 << 18), len(which))]
            out[a:b] = source[np.repeat(begin[which[i : i + (1 << 18)]] - tokens[i : i + len(some)] + a, some) + np.arange(b - a)]
        return out, np.concatenate([[0], tokens[text_ends + np.arange(1, len(text_ends) + 1)]])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per tokenizer file in each Python worker."""
    return Encoder(path)
