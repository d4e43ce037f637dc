"""A language model over words: a probabilistic suffix tree.

The root holds every word's share of the training tokens. A state below it stands for the one or more words
before a token and has next-word probabilities of its own. A sequence of words becomes a
state if the words that follow it diverge from those that follow its suffix. Each token is scored by the longest state that ends right before it.

One is taken off each count, so a sequence that occurs once changes no probability, and the
tree holds all that occur twice, whatever the size of the corpus. It grows with the
corpus and no task holds it whole. A text's log probability is a sum of weights, one for each
sequence in it: sequences and weights are dealt by hash and meet there. Only
the most frequent ones, whose number their least share bounds, are looked up in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.llm.batches import hash_words, pieces
from cartpath.sources.tables import remove_run_folder, run_folder, save_at

#: Stands for the end of a document among the hashes of words.
_END = np.uint64(0xE4D0F7E87E4D0F7E)
#: Tokens that a task works on together.
_RUN = 1 << 21
#: Tokens whose sequences meet in one group, on average.
_GROUP = 1 << 22
#: Bits by which a sequence's key turns before the next word joins it.
_TURN = 21
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class TreeParams:
    """Shares are of all training tokens. They decide where a weight is looked up, not what it is."""

    symbol_share: float = 1e-6  # of a word, to be looked up in every task; at most 1 / share words are
    sequence_share: float = 1e-5  # the same for longer sequences
    divergence: float = 1e-3  # nats per token that a state must gain over its suffix
    depth: int = 2  # words in the longest state

    def __post_init__(self) -> None:
        if min(self.symbol_share, self.sequence_share) <= 0 or not 0 <= self.depth < 64:
            raise ValueError("shares must be above 0 and depth from 0 to 63")


class Frequent(NamedTuple):
    """Sequences of one length that every task looks up, sorted by key, and their weights."""

    keys: np.ndarray
    weights: np.ndarray


@dataclass
class Level:
    """States of one length: a row for each next word that follows one at least twice; ``backoff`` is NULL where it was not kept.

    The rows are derived from the stored counts when they are read; scoring needs only the tree's weights.
    """

    rows: DataFrame

    @property
    def contexts(self) -> np.ndarray:
        """Keys of the states."""
        return self.rows.where("backoff IS NOT NULL").select("context").distinct().toArrow().column(0).to_numpy()


@dataclass
class Tree:
    words: np.ndarray  # sorted hashes of the words that are symbols 1, 2, ...; 0 stands for all others
    root: np.ndarray  # log probability of each symbol
    total: int  # training tokens
    slots: int  # total, distinct words and one for unknown words
    levels: list[Level] = field(default_factory=list)
    weights: list[DataFrame] = field(default_factory=list)  # (key, n, weight) of sequences of 1, 2, ... words
    frequent: list[Frequent] = field(default_factory=list)

    def log_probs(self, context: np.ndarray, known: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Log probability of each ``symbol`` after the ``known`` words of ``context``, from the levels."""
        found = np.empty(len(symbol))
        for key, length in set(zip(context.tolist(), known.tolist())):
            at = (context == key) & (known == length)
            found[at] = self._after(key, length)[symbol[at]]
        return found

    def _after(self, context: int, length: int) -> np.ndarray:
        rows = self.levels[length - 1].rows.where(F.col("context") == context).toArrow() if length else []
        if not len(rows):
            return self.root
        shorter = self._after(rows["shorter"][0].as_py(), length - 1)
        backoff, seen = rows["backoff"][0].as_py(), rows["seen"][0].as_py()
        if backoff is None:
            return shorter
        symbols = _find(self.words, rows["word"].to_numpy().view(np.uint64)) + 1
        own = np.bincount(symbols, rows["n"].to_numpy() - 1, len(self.root))
        return np.log(own / seen + np.exp(backoff + shorter))


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in a sorted table, -1 where it is missing."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _find_many(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """``_find`` in ascending order of the keys, which is faster where the table is large."""
    order, found = np.argsort(keys), np.empty(len(keys), np.int64)
    found[order] = _find(table, keys[order])
    return found


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([np.ones(min(len(ordered), 1), bool), ordered[1:] != ordered[:-1]]))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, each token's place in its document, and the tokens of each document."""
    words = hash_words(texts)
    hashes = np.insert(words.hashes, np.cumsum(words.counts), _END)
    sizes = words.counts + 1
    return hashes, np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes), sizes


def _turned(keys: np.ndarray, bits: int) -> np.ndarray:
    bits %= 64
    return keys << np.uint64(bits) | keys >> np.uint64(64 - bits) if bits else keys


def _sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """Key of the ``length`` words that end with each token."""
    keys = hashes.copy()
    for back in range(1, min(length, len(hashes))):
        keys[back:] ^= _turned(hashes[:-back], _TURN * back)
    return keys


def _followed(context: Column, word: Column) -> Column:
    """Key of a sequence and its next word, as ``_sequences`` gives it."""
    turned = F.shiftleft(context, _TURN).bitwiseOR(F.shiftrightunsigned(context, 64 - _TURN))
    return turned.bitwiseXOR(word)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``save_at``, after which the files of the shuffles behind ``df`` are no longer kept."""
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        return save_at(df, path)
    finally:
        conf.set(_CLEANUP, before)


def _count_words(texts: DataFrame) -> DataFrame:
    """``(key, n)``: how often each word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in _runs(_tokens(piece.column("text"))[0] for piece in pieces(batches, "text")):
            found, n = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _runs(some: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """The arrays of ``some``, joined up to runs of bounded length."""
    run, size = [], 0
    for one in some:
        run.append(one)
        size += one.shape[-1]
        if size >= _RUN:
            yield np.concatenate(run, axis=-1)
            run, size = [], 0
    if size:
        yield np.concatenate(run, axis=-1)


def _groups(keys: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings the keys of each group together, and where each group starts in it."""
    # Numbers of 16 bits are sorted in one go.
    group = ((keys >> np.uint64(20)) % np.uint64(groups)).astype(np.uint16 if groups <= 1 << 16 else np.int32)
    order = np.argsort(group, kind="stable")
    return order, np.searchsorted(group[order], np.arange(groups + 1))


def _dealt(groups: int, keys: np.ndarray, *others: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each group with its keys and what belongs to them, as bytes."""
    order, starts = _groups(keys, groups)
    columns = [x[order] for x in (keys, *others)]
    for group in np.flatnonzero(np.diff(starts)):
        cut = slice(starts[group], starts[group + 1])
        arrays = [pa.array([x[cut].tobytes()], pa.binary()) for x in columns]
        yield pa.RecordBatch.from_arrays([pa.array([group], pa.int32()), *arrays], ["part", "keys", "a", "b"][: len(arrays) + 1])


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _count_followers(texts: DataFrame, length: int, groups: int) -> DataFrame:
    """``(context, word, n)``: how often each word follows each sequence of ``length`` words, where it does twice or more."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sequences() -> Iterator[np.ndarray]:
            for piece in pieces(batches, "text"):
                hashes, place, _ = _tokens(piece.column("text"))
                yield np.stack([_sequences(hashes, length + 1), hashes])[:, place >= length]

        for keys, words in _runs(sequences()):
            order = np.argsort(keys)
            keys = keys[order]
            starts = _starts(keys)
            keys, words, n = keys[starts], words[order[starts]], np.diff(starts, append=len(keys))
            # Equal words in a row take little space in the shuffle.
            order = np.argsort(words)
            yield from _dealt(groups, keys[order], words[order], n[order].astype(np.uint32))

    def add_up(table: pa.Table) -> pa.Table:
        keys, words, n = (_joined(table[x], kind) for x, kind in (("keys", np.uint64), ("a", np.uint64), ("b", np.uint32)))
        order = np.argsort(keys)
        keys = keys[order]
        starts = _starts(keys)
        n = np.add.reduceat(n[order].astype(np.int64), starts)
        twice = n > 1
        keys, words = keys[starts[twice]], words[order[starts[twice]]]
        context = _turned(keys ^ words, 64 - _TURN)
        return pa.table({"context": context.view(np.int64), "word": words.view(np.int64), "n": n[twice]})

    dealt = texts.mapInArrow(deal, "part int, keys binary, a binary, b binary")
    return dealt.groupBy("part").applyInArrow(add_up, "context long, word long, n long")


def _with_contexts(followers: DataFrame, known: DataFrame) -> DataFrame:
    """``followers`` with what is ``known`` of each context: how often it was seen, and its key without the first word."""
    contexts = known.select(F.col("key").alias("context"), F.col("suffix").alias("shorter"), F.col("n").alias("seen"))
    return followers.join(contexts, "context")


def _level(followers: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """States and their next words, from the counts ``followers`` with their contexts and the ``known`` sequences that are one word shorter.

    One is taken off each count and given to the suffix's distribution, along
    with all that the words seen once have. A token thus doesn't vouch for itself, and
    the gain over the suffix is close to that on unseen text.
    """
    below = known.select(F.col("key").alias("suffix"), F.col("log_prob").alias("below"))
    rows = followers.withColumn("suffix", _followed(F.col("shorter"), F.col("word"))).join(below, "suffix")
    state = Window.partitionBy("context")
    rows = rows.withColumn("backoff", F.log((F.col("seen") - F.sum(F.col("n") - 1).over(state)) / F.col("seen")))
    rows = rows.withColumn("own", F.log((F.col("n") - 1) / F.col("seen") + F.exp(F.col("backoff") + F.col("below"))))
    gain = F.sum(F.col("n") * (F.col("own") - F.col("below"))).over(state) + (F.col("seen") - F.sum("n").over(state)) * F.col("backoff")
    rows = rows.withColumn("kept", gain >= least * F.col("seen"))
    return rows.select(
        "context",
        "shorter",
        "seen",
        F.when(F.col("kept"), F.col("backoff")).alias("backoff"),
        "word",
        _followed(F.col("context"), F.col("word")).alias("key"),
        "suffix",
        "n",
        F.when(F.col("kept"), F.col("own")).otherwise(F.col("below")).alias("log_prob"),
        F.when(F.col("kept"), F.col("own") - F.col("below") - F.col("backoff")).otherwise(0.0).alias("weight"),
    )


def _collect(counts: DataFrame, least: float, *columns: str) -> list[np.ndarray]:
    """Columns of the rows with at least so many occurrences, sorted by the first as unsigned numbers. Shares bound their number."""
    found = counts.where(F.col("n") >= float(least)).select(*columns).toArrow()
    keys, *others = (found.column(x).to_numpy() for x in columns)
    keys = keys.view(np.uint64)
    order = np.argsort(keys)
    return [x[order] for x in (keys, *others)]


def train(texts: DataFrame, params: TreeParams = TreeParams()) -> tuple[Tree, DataFrame]:
    """Learn a tree from all rows of ``texts`` (column ``text``), and store ``(key, n)``, the counts of all words.

    NULL and empty texts consist of their end alone. Without rows every word is unknown.
    """
    spark, texts = texts.sparkSession, texts.select("text")
    folder = run_folder(spark, "language_model")
    words = _stored(_count_words(texts), f"{folder}/words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    hashes, n = _collect(words, params.symbol_share * total, "key", "n")
    slots = total + distinct + 1
    seen = np.concatenate([[total - n.sum()], n])
    kinds = np.concatenate([[distinct - len(n) + 1], np.ones(len(n))])
    tree = Tree(hashes, np.log((seen + kinds) / slots), total, slots)

    share = F.log((F.col("n") + 1) / F.lit(slots))
    known = words.where("n > 1").select("key", F.lit(0).cast("long").alias("suffix"), "n", share.alias("log_prob"), F.lit(0.0).alias("weight"))
    derived = known
    for length in range(1, params.depth + 2):
        weights = known.select("key", "n", "weight")
        if length <= params.depth:
            followers = _stored(_count_followers(texts, length, total // _GROUP + 1), f"{folder}/followers_{length}")
            derived = _level(_with_contexts(followers, derived), derived, params.divergence)
            tree.levels.append(Level(derived))
            # Stored in between, so that the shuffles of both joins don't take up space at once.
            joined = _stored(_with_contexts(followers, known), f"{folder}/joined_{length}")
            level = _stored(_level(joined, known, params.divergence).drop("shorter", "word"), f"{folder}/level_{length}")
            remove_run_folder(spark, f"{folder}/joined_{length}")
            # Whatever follows a state, its own probabilities take the place of the suffix's.
            states = level.where("backoff IS NOT NULL").groupBy(F.col("context").alias("key"))
            weights = weights.union(states.agg(F.first("seen").alias("n"), F.first("backoff").alias("weight")))
            known = level
        weights = weights.where("weight != 0").groupBy("key").agg(F.first("n").alias("n"), F.sum("weight").alias("weight"))
        tree.weights.append(_stored(weights, f"{folder}/weights_{length}"))
        if length > 1:
            remove_run_folder(spark, f"{folder}/level_{length - 1}")
        least = params.symbol_share if length == 1 else params.sequence_share
        tree.frequent.append(Frequent(*_collect(tree.weights[-1], least * total, "key", "weight")))
    return tree, words


def _weigh(docs: DataFrame, length: int, weights: DataFrame, frequent: Frequent, groups: int) -> DataFrame:
    """``(text_key, more)``: the summed weights of each text's sequences of ``length`` words, without the frequent ones."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent.keys)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sequences() -> Iterator[np.ndarray]:
            for piece in pieces(batches, "text"):
                hashes, place, sizes = _tokens(piece.column("text"))
                keys = _sequences(hashes, length)
                texts = np.repeat(piece.column("text_key").to_numpy().view(np.uint64), sizes)
                yield np.stack([keys, texts])[:, (place >= length - 1) & (_find(sent.value, keys) < 0)]

        for keys, texts in _runs(sequences()):
            # Texts stay together, so that their keys take little space in the shuffle.
            yield from _dealt(groups, keys, texts)

    def add_up(texts: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = _starts(texts)
        return texts[starts], np.add.reduceat(weight, starts) if len(starts) else weight

    def look_up(dealt: pa.Table, weights: pa.Table) -> pa.Table:
        keys, texts = _joined(dealt["keys"], np.uint64), _joined(dealt["a"], np.uint64)
        known, weight = weights["key"].to_numpy().view(np.uint64), weights["weight"].to_numpy()
        order = np.argsort(known)
        at = _find_many(known[order], keys)
        # A text has a sum from most groups, too many for a row each.
        sums = list(_dealt(groups, *add_up(texts[at >= 0], weight[order][at[at >= 0]])))
        return pa.Table.from_batches(sums, pa.schema({"part": pa.int32(), "keys": pa.binary(), "a": pa.binary()}))

    def add_groups(sums: pa.Table) -> pa.Table:
        texts, more = _joined(sums["keys"], np.uint64), _joined(sums["a"], np.float64)
        order = np.argsort(texts)
        texts, more = add_up(texts[order], more[order])
        return pa.table({"text_key": texts.view(np.int64), "more": more})

    part = (F.shiftrightunsigned("key", 20) % groups).cast("int")
    dealt = docs.mapInArrow(deal, "part int, keys binary, a binary").groupBy("part")
    rest = weights.select(part.alias("part"), "key", "weight").groupBy("part")
    found = dealt.cogroup(rest).applyInArrow(look_up, "part int, keys binary, a binary")
    return found.groupBy("part").applyInArrow(add_groups, "text_key long, more double")


def score(docs: DataFrame, tree: Tree, words: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` for every row of ``docs``.

    ``score`` is the tree's log10 probability of the text with its end, ``base_score`` that of
    the root alone; ``n_known`` counts tokens seen in training. NULL and empty texts consist of their end.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language_model")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sent = spark.sparkContext.broadcast((tree.words, tree.root, tree.frequent))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, root, frequent = sent.value
        for piece in pieces(batches, "text"):
            hashes, place, sizes = _tokens(piece.column("text"))
            symbol = _find(symbols, hashes) + 1
            starts = np.cumsum(sizes) - sizes
            rare = symbol == 0
            base = np.where(rare, 0, root[symbol])
            own = base.copy()
            for length, (keys, weights) in enumerate(frequent, 1):
                at = _find(keys, _sequences(hashes, length))
                found = (at >= 0) & (place >= length - 1)
                own[found] += weights[at[found]]
            ends = np.concatenate([[0], np.cumsum(np.add.reduceat(rare.astype(np.int64), starts))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    piece.column("text_key"),
                    pa.array(sizes),
                    pa.array(sizes - np.diff(ends)),
                    pa.array(np.add.reduceat(base, starts) / np.log(10)),
                    pa.array(np.add.reduceat(own, starts) / np.log(10)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[rare].view(np.int64))),
                ],
                ["doc_id", "text_key", "n_tokens", "n_known", "base_score", "score", "rare"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_key long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    found = docs.mapInArrow(score_batches, schema).withColumn("row", F.monotonically_increasing_id())
    found = _stored(found, f"{folder}/scored")
    # Every rare word has its own share of the root's mass for rare words.
    share = F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(tree.slots))
    backoff = F.coalesce("weight", F.lit(0.0)) / F.lit(float(np.log(10)))
    words = words.join(tree.weights[0].select("key", "weight"), "key", "left")
    rare = found.select("row", F.explode("rare").alias("key")).join(words, "key", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("more_known"), F.sum(share).alias("more"), F.sum(backoff).alias("more_backoff"))
    found = found.drop("rare").join(_stored(rare, f"{folder}/rare"), "row", "left")

    tokens = found.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    longer = None
    for length in range(2, len(tree.weights) + 1):
        some = _weigh(docs, length, tree.weights[length - 1], tree.frequent[length - 1], tokens // _GROUP + 1)
        some = _stored(some, f"{folder}/weighed_{length}")
        longer = longer.union(some) if longer else some
    if longer:
        # Rows with the same text have brought its sequences once each.
        copies = found.groupBy("text_key").agg(F.count("*").alias("copies"))
        longer = longer.groupBy("text_key").agg(F.sum("more").alias("longer")).join(copies, "text_key")
        found = found.join(longer.select("text_key", (F.col("longer") / F.col("copies") / F.lit(float(np.log(10)))).alias("longer")), "text_key", "left")
    else:
        found = found.withColumn("longer", F.lit(0.0))

    def or_none(name: str) -> Column:
        return F.coalesce(name, F.lit(0.0))

    return found.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + or_none("more")).alias("base_score"),
        (F.col("score") + or_none("more") + or_none("more_backoff") + or_none("longer")).alias("score"),
    )
