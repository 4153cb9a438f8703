"""Byte-level BPE over whole batches of texts, with a table of the words seen so far.

The tokenizer's split rule only looks at the kind of a character and its neighbours, so
the state of its automaton depends on a few characters at most.  All transitions of a
batch can therefore be taken at once, and a chunk needs no state from the one before.
Each word's tokens are worked out by tiktoken when the word is first seen, and then kept
in a table by the word's hash.  A running total over the words gives the number of tokens
of every text.
"""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import regex
import tiktoken

from graphloom.llm.words import mix, range_hashes

KNOWN_WORDS = 500_000  # words kept by a worker before it starts afresh
OTHER, LETTER, NUMBER, BREAK, SPACE = range(5)
_MARK = "<|next|>"  # mixes letters and symbols, so no word holds it


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point; surrogates don't occur in texts."""
    points = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BREAK, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, points):
            a, b = ord(m[0][0]), ord(m[0][-1]) + 1
            kinds[a:b] = kind
            if a < 0xD800 < b:
                kinds[0xD800:0xE000] = OTHER
    kinds[ord(" ")] = SPACE
    return kinds


@cache
def _point_values() -> np.ndarray:
    return mix(np.arange(1, 0x110001, dtype=np.uint64))


def word_starts(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the words of texts start; ``bounds`` are the starts of the texts and the end of the last.

    A word is a run of letters, of numbers or of other characters, with one space before
    it if there is one; an English contraction such as 's; or white space.
    """
    n = len(points)
    kind = _kinds()[points]
    before = np.empty_like(kind)
    before[1:], before[:1] = kind[:-1], BREAK
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    white, white_before = kind >= BREAK, before >= BREAK
    last = np.zeros(n, bool)  # the white space before something else in the same text
    last[:-1] = ~white[1:] & ~edge[1:-1]
    start = np.where(white, ~white_before | last, (before != SPACE) & (before != kind)) | edge[:-1]

    quotes = np.flatnonzero((points == ord("'")) & start)
    ends = bounds[np.searchsorted(bounds, quotes, "right")]
    at = lambda k: np.where(quotes + k < ends, points[np.minimum(quotes + k, n - 1)], 0)
    one, two = at(1), at(2)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    for chosen, length in ((short, 2), (long, 3)):
        start[quotes[chosen] + 1] = False
        after = quotes[chosen] + length
        start[after[after < n]] = True
    return np.flatnonzero(start)


def _bytes_of_characters() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Transducer:
    """Tokens of texts for a byte-level BPE tokenizer given as the text of its JSON file."""

    def __init__(self, tokenizer: str):
        told = json.loads(tokenizer)
        byte = _bytes_of_characters()
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        ranks = {bytes(byte[c] for c in w): i for w, i in told["model"]["vocab"].items() if w not in self.special}
        self.mark = max([*ranks.values(), *self.special.values()]) + 1
        self.encoding = tiktoken.Encoding(
            "words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens=self.special | {_MARK: self.mark}
        )
        self.find_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.first, self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def words(self, text: str, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The table index of every word of the texts joined in ``text``, and the word each text starts at."""
        if not text:
            return np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        special = np.array([m.span() for m in self.find_special.finditer(text)], np.int64).reshape(-1, 2)
        whole = np.searchsorted(bounds, special[:, 0], "right") == np.searchsorted(bounds, special[:, 1], "left")
        special = special[whole]  # not across two texts
        cuts = np.unique(np.concatenate([bounds, special.ravel()])) if len(special) else np.unique(bounds)
        starts = word_starts(points, cuts)
        if len(special):
            i = np.searchsorted(special[:, 0], starts, "right") - 1
            starts = starts[(i < 0) | (starts == special[i, 0]) | (starts >= special[i, 1])]
        ends = np.append(starts[1:], len(points))
        hashes = range_hashes(_point_values()[points], starts, ends)
        distinct, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > KNOWN_WORDS:
            self.forget()
        keys = distinct.tolist()
        index = np.array(list(map(self.known.get, keys, [-1] * len(keys))), np.int64)
        new = np.flatnonzero(index < 0)
        if len(new):
            index[new] = np.arange(len(new)) + len(self.known)
            self._learn([text[a:b] for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)])
            self.known.update(zip(distinct[new].tolist(), index[new].tolist(), strict=True))
        return index[inverse], np.searchsorted(starts, bounds)

    def _learn(self, words: list[str]) -> None:
        ids = np.array(self.encoding.encode(_MARK.join(words) + _MARK, allowed_special="all"), np.uint32)
        marks = np.flatnonzero(ids == self.mark)
        count = np.diff(marks, prepend=-1) - 1
        first = len(self.ids) + np.cumsum(count) - count
        self.first, self.count = np.concatenate([self.first, first]), np.concatenate([self.count, count])
        self.ids = np.concatenate([self.ids, ids[ids != self.mark]])

    def count_tokens(self, text: str, bounds: np.ndarray) -> np.ndarray:
        """The number of tokens of each text."""
        index, at = self.words(text, bounds)
        emitted = np.concatenate([[0], np.cumsum(self.count[index])])
        return np.diff(emitted[at])

    def token_ids(self, text: str, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text starts."""
        index, at = self.words(text, bounds)
        count = self.count[index]
        emitted = np.concatenate([[0], np.cumsum(count)])
        return self.ids[np.repeat(self.first[index] - emitted[:-1], count) + np.arange(emitted[-1])], emitted[at]


@cache
def transducer(tokenizer: str) -> Transducer:
    """One transducer for each tokenizer and worker, which keeps what it has compiled."""
    return Transducer(tokenizer)


def joined(data: np.ndarray, offsets: np.ndarray) -> tuple[str, np.ndarray]:
    """UTF-8 texts as one string, and their bounds in characters."""
    text = data.tobytes().decode()
    if len(text) == len(data):
        return text, offsets
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    return text, np.searchsorted(heads, offsets)
