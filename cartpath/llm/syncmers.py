"""Document fingerprints from closed syncmers.

A run of words is chosen when the smallest hash among its words is that of its first or last
word. Whether a run is chosen depends on its own words alone, so two texts
choose the same runs wherever they agree, whatever stands around. The hashes of the chosen
runs, in order, are a text's fingerprint: those that two fingerprints have in the same order show how much the
texts share, however short the shared part is. The smallest of the hashes make up a
digest of bounded size whose overlap estimates that of all anchors; it is too
coarse for a short passage in long texts. Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
SIZE = 64
#: Stands before the first and after the last word, so that short texts and the ends of long ones have anchors too.
EDGE = -(1 << 63)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once and not for every use."""
    return F.transform(F.array(value), use)[0]


def anchors(text: Column, words: int = WORDS) -> Column:
    """All anchors of a text in order: ``hash``, of 32 bits, and ``word``, the place of the first word from 0.

    Words are what white space separates. Anchors that begin before the text have places
    below 0. NULL, empty and blank texts have none: an empty array.
    """
    found = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    edges = F.array_repeat(F.lit(EDGE), words - 1)

    def chosen(hashes: Column) -> Column:
        def is_anchor(i: Column) -> Column:
            inner = F.least(*[F.get(hashes, i + j) for j in range(1, words - 1)])
            return F.least(F.get(hashes, i), F.get(hashes, i + words - 1)) <= inner

        def anchor(i: Column) -> Column:
            run = F.xxhash64(*[F.get(hashes, i + j) for j in range(words)])
            return F.struct(F.shiftrightunsigned(run, 32).alias("hash"), (i - (words - 1)).alias("word"))

        every = F.transform(F.filter(F.sequence(F.lit(0), F.size(hashes) - words), is_anchor), anchor)
        return F.when(F.size(hashes) > 2 * (words - 1), every).otherwise(F.expr("cast(array() as array<struct<hash: bigint, word: int>>)"))

    return _let(F.concat(edges, F.transform(found, lambda w: F.xxhash64(w)), edges), chosen)


def digest(anchors: Column, size: int = SIZE) -> Column:
    """The ``size`` smallest hashes of ``anchors``, ascending."""
    return F.slice(F.array_sort(F.array_distinct(anchors["hash"])), 1, size)


def bounded_fingerprint(text: Column, words: int = WORDS, size: int = SIZE) -> Column:
    """The ``size`` smallest anchor hashes of a text, ascending. Equal texts have equal fingerprints."""
    return digest(anchors(text, words), size)


def _starts(items: Column, begins: Callable[[Column, Column], Column]) -> Column:
    """``(first, n)`` of each group of neighbours; ``begins(before, item)`` tells where a new one starts."""
    firsts = F.filter(F.transform(items, lambda _, i: i), lambda i: (i == 0) | begins(F.get(items, i - 1), F.get(items, i)))
    return _let(firsts, lambda f: F.transform(f, lambda i, g: F.struct(i.alias("first"), (F.coalesce(F.get(f, g + 1), F.size(items)) - i).alias("n"))))


def _matches(a: Column, b: Column) -> Column:
    """Places in ``b`` of the hashes that both arrays have, in the order of ``a``; the nth of equal hashes meets the nth."""

    def side(hashes: Column, number: int) -> Column:
        return F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), F.lit(number).alias("side"), i.alias("at")))

    def numbered(items: Column) -> Column:
        groups = _starts(items, lambda x, y: (x["hash"] != y["hash"]) | (x["side"] != y["side"]))

        def number(group: Column) -> Column:
            def one(k: Column) -> Column:
                item = F.get(items, group["first"] + k)
                return F.struct(item["hash"].alias("hash"), k.alias("nth"), item["side"].alias("side"), item["at"].alias("at"))

            return F.transform(F.sequence(F.lit(0), group["n"] - 1), one)

        return F.sort_array(F.flatten(F.transform(groups, number)))

    def met(items: Column) -> Column:
        pairs = F.filter(_starts(items, lambda x, y: (x["hash"] != y["hash"]) | (x["nth"] != y["nth"])), lambda g: g["n"] == 2)
        places = F.transform(pairs, lambda g: F.struct(F.get(items, g["first"])["at"].alias("a"), F.get(items, g["first"] + 1)["at"].alias("b")))
        return F.sort_array(places)["b"]

    return _let(_let(F.sort_array(F.concat(side(a, 0), side(b, 1))), numbered), met)


def _longest_rise(places: Column) -> Column:
    """Length of the longest rising subsequence of different numbers.

    Runs of consecutive numbers are taken whole, so the work grows with the pieces that two texts share, not with their words.
    """

    def add(done: Column, run: Column) -> Column:
        before = F.array_max(F.filter(done, lambda d: d["last"] < run["start"]))
        return F.concat(done, F.array(F.struct((F.coalesce(before["n"], F.lit(0)) + run["n"]).alias("n"), (run["start"] + run["n"] - 1).alias("last"))))

    def longest(places: Column) -> Column:
        runs = F.transform(_starts(places, lambda x, y: y != x + 1), lambda g: F.struct(F.get(places, g["first"]).alias("start"), g["n"].alias("n")))
        none = F.expr("cast(array() as array<struct<n: int, last: int>>)")
        return F.aggregate(runs, none, add, lambda done: F.coalesce(F.array_max(done)["n"], F.lit(0)))

    return _let(places, longest)


def common_anchors(a: Column, b: Column) -> Column:
    """How many anchors two texts have in common in the same order."""

    def common(x: Column) -> Column:
        return F.when(F.arrays_overlap(x["a"], x["b"]), _longest_rise(_matches(x["a"], x["b"]))).otherwise(0)

    return _let(F.struct(a["hash"].alias("a"), b["hash"].alias("b")), common)


def shared_part(a: Column, b: Column) -> Column:
    """Share of the anchors of two texts that both have in the same order, 0 to 1; 1 for two texts without any."""
    every = F.size(a) + F.size(b)
    return F.when(every == 0, 1.0).otherwise(_let(common_anchors(a, b), lambda n: n / (every - n)))


def likeness(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of anchors that two bounded fingerprints' texts have in common, 0 to 1; 1 for two empty ones."""
    both = F.slice(F.array_sort(F.array_union(a, b)), 1, size)
    common = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def fingerprint(anchors: Column) -> Column:
    """The hashes of all ``anchors`` in order as text, eight hexadecimal digits for each. Equal texts have equal fingerprints."""
    return F.lower(F.array_join(F.transform(anchors["hash"], lambda h: F.lpad(F.hex(h), 8, "0")), ""))
