"""Splitting texts into words as byte-level tokenizers do, for a whole column at once.

The rule: the endings 's 't 're 've 'm 'll 'd; runs of letters, of numbers and of
other marks, each with one blank before it; white space that is left. The words
of a text are all of it, so they are cut out of its bytes without a copy.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

SPACE, LETTER, NUMBER, OTHER = range(4)


@cache
def _kinds() -> np.ndarray:
    """The kind of every character."""
    kinds, every = np.full(0x110000, OTHER, np.uint8), "".join(map(chr, range(0x110000)))
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, every):
            kinds[found.start() : found.end()] = kind
    return kinds


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, first byte and kind of every character of UTF-8 text."""
    places = np.flatnonzero((data & 0xC0) != 0x80)
    first = data[places]
    kinds = _kinds()[first]
    wide = np.flatnonzero(first >= 0xC0)
    if len(wide):
        at, lead = places[wide], first[wide].astype(np.int32)
        size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
        code = lead & (0xFF >> (size + 1))
        for i in (1, 2, 3):
            more = size > i
            code[more] = code[more] << 6 | data[at[more] + i] & 0x3F
        kinds[wide] = _kinds()[code]
    return places, first, kinds


def _special_places(data: memoryview, offsets: np.ndarray, special: re.Pattern[bytes]) -> list[tuple[int, int]]:
    """Where special tokens stand; none goes from one text into the next."""
    found, start = [], 0
    while match := special.search(data, start):
        begin, end = match.span()
        within = np.searchsorted(offsets, begin, side="right") == np.searchsorted(offsets, end, side="left")
        found += [(begin, end)] * bool(within)
        start = end if within else begin + 1
    return found


def split_words(texts: pa.Array, special: re.Pattern[bytes] | None = None) -> tuple[pa.Array, np.ndarray]:
    """Words of all ``texts`` in order, as bytes, and how many each text has. NULL has none.

    What ``special`` matches is a word of its own and parts the text before it from that after it.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    begin, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    if not size:
        return pa.array([], pa.large_binary()), np.zeros(len(texts), np.int64)
    buffer, offsets = texts.buffers()[2].slice(begin, size), offsets - begin
    places, first, kinds = _characters(np.frombuffer(buffer, np.uint8))
    n, first = len(places), np.append(first, [0, 0])

    specials = _special_places(memoryview(buffer), offsets, special) if special else []
    edge = np.zeros(n + 3, bool)  # the first character of each text, and what is behind the last
    edge[np.searchsorted(places, np.concatenate([offsets, np.array(specials, np.int64).ravel()]))] = True

    changes = edge[:n].copy()
    changes[1:] |= kinds[1:] != kinds[:-1]
    blank_before = np.zeros(n, bool)
    blank_before[1:] = (first[: n - 1] == ord(" ")) & ~edge[1:n]
    starts = np.zeros(n + 3, bool)
    starts[:n] = changes & ((kinds == SPACE) | ~blank_before)
    starts[: n - 1] |= (kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~edge[1:n]

    marks = np.flatnonzero((first[:n] == ord("'")) & changes & ~blank_before)
    marks = marks[~edge[marks + 1]]
    one, two = first[marks + 1], first[marks + 2]
    short = marks[np.isin(one, list(b"stmd"))]
    long = marks[(((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))) & ~edge[marks + 2]]
    starts[short + 1] = starts[long + 1] = False
    starts[short + 2] = starts[long + 3] = True

    for begin, end in specials:
        begin, end = np.searchsorted(places, (begin, end))
        starts[begin + 1 : end] = False
    words = np.append(places[starts[:n]], size)
    found = pa.Array.from_buffers(pa.large_binary(), len(words) - 1, [None, pa.py_buffer(words), buffer])
    return found, np.diff(np.searchsorted(words, offsets))
