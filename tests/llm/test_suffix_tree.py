from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cartpath.llm import suffix_tree

SCHEMA = "doc_id long, text string, n string, key string"


def _texts(count: int, seed: int) -> list[str]:
    """Made-up texts in which each word mostly decides the next, and two words the one after 'c'."""
    chance = random.Random(seed)
    texts = []
    for _ in range(count):
        words = ["a", chance.choice("bc")]
        while len(words) < 60:
            if words[-1] == "c":
                words.append("x" if words[-2] == "a" else "y")
            else:
                words.append(chance.choice({"a": "bc", "b": "bca", "x": "ab", "y": "bc"}.get(words[-1], "abcxy")))
            if chance.random() < 0.02:
                words.append(f"rare{chance.randrange(10**6)}")
        texts.append(" ".join(words))
    return texts


def _rows(spark, texts):
    return spark.createDataFrame([(i, t, "n", "key") for i, t in enumerate(texts)], SCHEMA)


def _words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", lower), "\n"]


def test_base_score_matches_counts_taken_one_by_one(spark):
    learnt = ["The cat\tsat", "the DOG sat sat", None, "", "É é the"]
    asked = [*learnt, "the bird", "the " * 3000, "the bird", "É x"]
    tree, words = suffix_tree.train(_rows(spark, learnt), suffix_tree.TreeParams(symbol_share=0.2))
    rows = sorted(suffix_tree.score(_rows(spark, asked), tree, words).collect())
    counts = Counter(w for t in learnt for w in _words(t))
    slots = sum(counts.values()) + len(counts) + 1
    assert tree.total == sum(counts.values()) and [r.doc_id for r in rows] == list(range(len(asked)))
    for row, text in zip(rows, asked):
        tokens = _words(text)
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(w in counts for w in tokens))
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / slots) for w in tokens))


def test_longer_states_predict_unseen_text_better(spark):
    learnt, unseen = _rows(spark, _texts(300, 1)), _rows(spark, _texts(40, 2))
    totals = []
    for depth in (0, 1, 2):
        tree, words = suffix_tree.train(learnt, suffix_tree.TreeParams(symbol_share=1e-3, depth=depth))
        rows = suffix_tree.score(unseen, tree, words).collect()
        totals.append(sum(r.score for r in rows))
        if not depth:
            assert totals[0] == pytest.approx(sum(r.base_score for r in rows))
    assert totals[0] * 0.8 < totals[1] < totals[2] * 1.05 < 0


def test_every_state_shares_out_one(spark):
    tree, _ = suffix_tree.train(_rows(spark, _texts(200, 3)), suffix_tree.TreeParams(symbol_share=1e-3))
    symbols = np.arange(len(tree.root))
    assert np.exp(tree.root).sum() == pytest.approx(1)
    assert all(len(level.contexts) for level in tree.levels) and len(tree.levels) == 2
    for length, level in enumerate(tree.levels, 1):
        for context in level.contexts:
            found = tree.log_probs(np.full(len(symbols), context), np.full(len(symbols), length), symbols)
            assert np.exp(found).sum() == pytest.approx(1)


def test_nothing_to_learn_from_or_to_score(spark):
    none = spark.createDataFrame([], SCHEMA)
    tree, words = suffix_tree.train(none)
    [row] = suffix_tree.score(_rows(spark, ["a b"]), tree, words).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    assert suffix_tree.score(none, tree, words).collect() == []


def _plain_scores(learnt: list[str], asked: list[str], depth: int, divergence: float) -> list[float]:
    """The tree's scores, from counts of every sequence in plain dictionaries."""
    counts = [Counter() for _ in range(depth + 1)]
    for text in learnt:
        words = _words(text)
        for length, count in enumerate(counts):
            count.update(tuple(words[i : i + length + 1]) for i in range(len(words) - length))
    slots = sum(counts[0].values()) + len(counts[0]) + 1
    followers = {}
    for count in counts[1:]:
        for sequence, n in count.items():
            followers.setdefault(sequence[:-1], {})[sequence[-1]] = n
    kept = {}

    def probability(context: tuple[str, ...], word: str) -> float:
        if not context:
            return (counts[0][word,] + 1) / slots
        below = probability(context[1:], word)
        return own(context, word, below) if kept.get(context) else below

    def own(context: tuple[str, ...], word: str, below: float) -> float:
        after = followers[context]
        return (max(after.get(word, 0) - 1, 0) + len(after) * below) / sum(after.values())

    for context in sorted(followers, key=len):
        after, gain = followers[context], 0
        for word, n in after.items():
            below = probability(context[1:], word)
            # A word seen once counts with what the state leaves to its suffix.
            gain += n * math.log(own(context, word, below) / below)
        kept[context] = gain >= divergence * sum(after.values())
    return [
        sum(math.log10(probability(tuple(words[max(0, i - depth) : i]), word)) for i, word in enumerate(words))
        for words in map(_words, asked)
    ]


@pytest.mark.parametrize("share", [1e-9, 0.02, 1.0])
def test_scores_match_plain_counts_wherever_weights_are_looked_up(spark, share):
    learnt = _texts(60, 4)
    asked = [*_texts(10, 5), *learnt[:3], learnt[0], "", None, "a", "c x unheard c"]
    params = suffix_tree.TreeParams(symbol_share=share, sequence_share=share, depth=3)
    tree, words = suffix_tree.train(_rows(spark, learnt), params)
    rows = sorted(suffix_tree.score(_rows(spark, asked), tree, words).collect())
    assert [r.score for r in rows] == pytest.approx(_plain_scores(learnt, asked, 3, params.divergence))


def test_a_sequence_seen_twice_counts_in_a_large_corpus(spark):
    # Made-up filler: its tokens make two occurrences a tiny share of all.
    learnt = ["one two three", "one two three", *["filler " * 50_000] * 40]
    tree, words = suffix_tree.train(_rows(spark, learnt))
    [row] = suffix_tree.score(_rows(spark, ["one two three"]), tree, words).collect()
    assert row.score > row.base_score + 5
    assert row.score == pytest.approx(_plain_scores(learnt, ["one two three"], 2, 1e-3)[0])
