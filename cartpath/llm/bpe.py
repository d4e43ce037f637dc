"""Byte-pair encoding by an automaton over tokens, and decoding from its arc labels.

The automaton reads tokens and accepts just the sequences that the merges can
leave behind. It starts as one state with an arc for each byte, and every merge
(u, v) -> w adds a gadget: w goes wherever u went before, and the state after u
loses its arc v. The state after w is a copy of that after v, made at that time.
Copies and new arcs are kept as links to what they were made from, and lost arcs
with the time of their loss, so the tables take one row for each merge.

Any word has exactly one accepted sequence.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterable
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartpath.llm.batches import pieces
from cartpath.llm.word_split import split_words

PIECE_BYTES = 4 << 20

#: Encoded words that a Python worker keeps, the longest of them in bytes, and the transitions that it keeps.
MOST_WORDS, LONGEST_WORD, MOST_ARCS = 400_000, 64, 1_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a tokenizer's file: its own if that prints, else one from U+0100 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printed))
    return {chr(b): b for b in printed} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Transitions(dict):
    """Whether each pair of a state and a label has an arc, worked out when first asked for."""

    def __init__(self, has_arc: Callable[[int, int], bool]):
        self.has_arc = has_arc

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= MOST_ARCS:
            self.clear()
        found = self[pair] = self.has_arc(*pair)
        return found


class Automaton:
    """Token ids number both the arc labels and the states: a state is what can follow its token."""

    def __init__(self, ids: dict[bytes, int], merges: Iterable[tuple[bytes, bytes]]):
        size = max(ids.values()) + 1
        self.labels = {text: ids[text] for text in (bytes([b]) for b in range(256)) if text in ids}
        self.made, self.parts, self.sizes = [0] * size, [(-1, -1)] * size, [1] * size
        self.lost: dict[tuple[int, int], int] = {}
        for time, (left, right) in enumerate(merges, 1):
            text, u, v = left + right, ids[left], ids[right]
            if text in self.labels:
                raise ValueError(f"two merges make {text!r}")
            if self.has_arc(u, v):  # otherwise u and v never meet
                self._add_gadget(time, u, v, text, ids[text])
        self.longest = max(map(len, self.labels))
        self.arcs = Transitions(self.has_arc)

    def _add_gadget(self, time: int, u: int, v: int, text: bytes, w: int) -> None:
        self.labels[text] = w
        self.made[w], self.parts[w], self.sizes[w] = time, (u, v), len(text)
        self.lost[u, v] = time

    def has_arc(self, state: int, label: int) -> bool:
        """Whether ``label`` can follow ``state``: no arc that either was copied from was lost before the copy."""
        made, before = self.made, math.inf
        while self.lost.get((state, label), math.inf) >= before:
            if made[state] > made[label]:
                before, state = made[state], self.parts[state][1]
            elif made[label]:
                before, label = made[label] + 1, self.parts[label][0]
            else:
                return True
        return False

    def encode(self, word: bytes) -> tuple[int, ...]:
        """Labels of the path that spells ``word``: long labels first, and back where none can follow.

        No byte is reached by two paths, so each is left behind once at most.
        """
        labels, arcs, path, start = self.labels, self.arcs, [], 0
        stop = size = len(word)
        while start < size:
            for end in range(min(stop, start + self.longest), start, -1):
                label = labels.get(word[start:end])
                if label is not None and (not start or arcs[path[-1], label]):
                    path.append(label)
                    start, stop = end, size
                    break
            else:
                if not start:
                    raise ValueError(f"no tokens for {word!r}")
                start, stop = start - self.sizes[path.pop()], start - 1
        return tuple(path)


class Encoder(dict):
    """Ids of each word, found when first asked for; special tokens are words of their own."""

    def __init__(self, path: str):
        file = _tokenizer_file(path)
        letters = byte_letters()
        ids = {bytes(map(letters.__getitem__, text)): i for text, i in file["model"]["vocab"].items()}
        merges = (x.split(" ") if isinstance(x, str) else x for x in file["model"]["merges"])
        self.automaton = Automaton(ids, (tuple(bytes(map(letters.__getitem__, x)) for x in pair) for pair in merges))
        self.special = {x["content"].encode(): (x["id"],) for x in file["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.pattern = re.compile(b"|".join(map(re.escape, longest_first))) if longest_first else None
        super().__init__(self.special)

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        ids = self.automaton.encode(word)
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
                self.update(self.special)
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text. Each different word is looked up once."""
        words, counts = split_words(texts, self.pattern)
        coded = words.dictionary_encode()
        ids = [self[word] for word in coded.dictionary.to_numpy(zero_copy_only=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        starts, flat = np.cumsum(sizes) - sizes, np.fromiter(chain.from_iterable(ids), np.int32)
        word = coded.indices.to_numpy()
        sizes = sizes[word]
        done = np.concatenate([[0], np.cumsum(sizes)])
        found = flat[np.repeat(starts[word] - done[:-1], sizes) + np.arange(done[-1])]
        ends = done[np.concatenate([[0], np.cumsum(counts)])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32()))


def _tokenizer_file(path: str) -> dict:
    """The file at ``path``, if this module gives the same ids as the tokenizer that it describes."""
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    split, model = found["pre_tokenizer"] or {}, found["model"]
    plain = not found["normalizer"] and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
    plain = plain and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    plain = plain and not any(x[k] for x in found["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))
    if not plain:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return found


@cache
def encoder(path: str) -> Encoder:
    """One for each Python worker, which serves many tasks."""
    return Encoder(path)


@cache
def _labels(path: str) -> pa.Array:
    """The bytes that each id stands for; the last entry is empty, for ids that stand for none."""
    found = encoder(path)
    texts = {i: text for text, i in found.automaton.labels.items()} | {i: text for text, (i,) in found.special.items()}
    return pa.array([texts.get(i, b"") for i in range(max(texts) + 2)], pa.large_binary())


def encode(text: Column | str, path: str) -> Column:
    """Token ids of ``text`` with the byte-level tokenizer in the file at ``path``, as an array of int.

    Special tokens are found in the text; none are added. NULL and empty texts have no ids.
    Every executor must find the file at ``path``.
    """

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        parts = pieces([pa.RecordBatch.from_arrays([texts], ["text"])], "text", PIECE_BYTES)
        found = [encoder(path).encode(part.column("text")) for part in parts]
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    return run(text)


def decode(ids: Column | str, path: str) -> Column:
    """Text of token ids: the labels of their arcs, one after the other.

    Ids that the tokenizer lacks stand for nothing. Bytes that are not UTF-8 become U+FFFD. NULL gives an empty text.
    """

    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        labels = _labels(path)
        flat = pc.fill_null(lists.flatten(), -1)
        known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(labels)))
        texts = labels.take(pc.if_else(known, flat, len(labels) - 1))
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])
        places = np.frombuffer(texts.buffers()[1], np.int64)[ends.astype(np.int64)]
        joined = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(places), texts.buffers()[2]])
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.decode(errors="replace") for x in joined.to_pylist()], pa.string())

    return run(ids)
