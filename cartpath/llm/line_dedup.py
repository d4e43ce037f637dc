"""Lines that repeat across documents, also with a few characters changed.

Two lines within ``k`` edits share at least one of k + 1 segments: whichever way the edits
fall, one segment of the shorter line stands unchanged in the longer one, moved by no more
than the edits before it. So every line files its segments under their number, the
line's length and their text, and looks up those of its own substrings that
may match. Pairs that meet are compared by edit distance. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.operators.graph import connected_components
from cartpath.operators.relational import join_back
from cartpath.sources.tables import run_folder, save_at

EDITS = 2
#: Shorter lines repeat only as exact copies: a few edits would turn them into something else.
LEAST_CHARS = 20
#: Common letters, whose counts rule out most pairs that no few edits can join.
LETTERS = "aeioutnsrlhdcmgp"
#: Up to so many lines (8 bytes each) are sent to every task to fetch their texts; more are joined by a shuffle.
BROADCAST_LINES = 2_000_000


def _segment(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and size of segment ``i`` of a line; the last ones take what doesn't divide."""
    size = F.floor(length / (edits + 1)).cast("int")
    longer = F.greatest(F.lit(0), F.lit(i - edits - 1) + length % (edits + 1))
    return size * i + longer, size + (F.lit(edits - i) < length % (edits + 1)).cast("int")


def _keys(line: Column, n: Column, edits: int) -> list[tuple[Column, bool]]:
    """Where a line of length ``n`` looks for lines at most as long, and whether it is filed there itself."""
    keys = []
    for less in range(edits + 1):
        length = n - less
        for i in range(edits + 1):
            start, size = _segment(length, i, edits)
            # Edits before the segment move it by i at most, those after it leave edits - i.
            for move in range(max(-i, less - edits + i), min(i, less + edits - i) + 1):
                keys.append((F.xxhash64(F.lit(i), length, F.substring(line, start + move + 1, size)), not less and not move))
    return keys


def _letter_counts(line: Column) -> Column:
    """How often each of 16 letters stands in ``line``, modulo 16, in one number."""
    return sum((F.shiftleft((F.octet_length(line) - F.octet_length(F.replace(line, F.lit(x)))).cast("long") % 16, 4 * i) for i, x in enumerate(LETTERS)), F.lit(0))


def _least_edits_twice(a: Column, b: Column) -> Column:
    """A number that is at most twice the edits between lines with these ``_letter_counts``: an edit takes one letter away, adds one, or does both."""

    def apart(i: int) -> Column:
        x, y = (F.shiftright(counts, 4 * i).bitwiseAND(F.lit(15)) for counts in (a, b))
        return F.least(F.abs(x - y), 16 - F.abs(x - y))

    return sum((apart(i) for i in range(16)), F.lit(0))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two lines of ``edits`` characters or more are at most ``edits`` insertions, deletions or changes apart.

    Hyyrö's bit-parallel method over a diagonal band: the bits of one small number hold the differences
    between neighbouring cells of a column of the edit table, as far as ``edits`` allow.
    """
    # An array of one, transformed, splits the lines once and not again for every character.
    lines = F.array(F.struct(F.split(a, "").alias("x"), F.split(b, "").alias("y"), F.length(a).alias("n"), F.length(b).alias("m")))
    distance = F.transform(lines, lambda s: _band_distance(s["x"], s["y"], s["n"], s["m"], edits))[0]
    return (F.abs(F.length(a) - F.length(b)) <= edits) & (distance <= edits)


def _band_distance(x: Column, y: Column, n: Column, m: Column, edits: int) -> Column:
    """Edit distance of two arrays of characters of lengths ``n`` and ``m``; right up to ``edits``, more beyond."""
    bits = 2 * edits + 2
    full, top = (1 << bits) - 1, 1 << bits - 1

    def flip(c: Column) -> Column:
        return c.bitwiseXOR(F.lit(full))

    def step(state: Column, i: Column) -> Column:
        own = F.get(y, i)
        equal = sum(
            (F.coalesce(F.when(i + edits + 1 - bits + j >= 0, F.get(x, i + edits + 1 - bits + j) == own), F.lit(False)).cast("int") * (1 << j) for j in range(bits)),
            F.lit(0),
        )

        def column(s: Column) -> Column:
            up, down, same = s["up"], s["down"], s["same"]
            zero = (same.bitwiseAND(up) + up).bitwiseAND(F.lit(full)).bitwiseXOR(up).bitwiseOR(same).bitwiseOR(down)
            return F.struct(zero.alias("zero"), up.alias("up"), down.alias("down"))

        def advance(s: Column) -> Column:
            zero, up, down = s["zero"], s["up"], s["down"]
            right, left = down.bitwiseOR(flip(zero.bitwiseOR(up))), zero.bitwiseAND(up)
            half = F.shiftright(zero, 1)
            # Along the diagonal first, then along the last row towards the corner.
            row = F.call_function("shiftright", F.lit(top), i - (n - edits) + 1)
            diagonal = (zero.bitwiseAND(F.lit(top)) == 0).cast("int")
            last = (right.bitwiseAND(row) != 0).cast("int") - (left.bitwiseAND(row) != 0).cast("int")
            return F.struct(
                left.bitwiseOR(flip(half.bitwiseOR(right))).alias("up"),
                half.bitwiseAND(right).alias("down"),
                (state["distance"] + F.when(i < n - edits, diagonal).otherwise(last)).alias("distance"),
            )

        # Arrays of one, transformed, name a value that is used several times.
        first = F.array(F.struct(state["up"].alias("up"), state["down"].alias("down"), equal.alias("same")))
        return F.transform(F.transform(first, column), advance)[0]

    start = F.struct(F.lit(full ^ ((1 << bits - edits - 1) - 1)).alias("up"), F.lit(0).alias("down"), F.lit(edits).alias("distance"))
    return F.aggregate(F.sequence(F.lit(0), m - 1), start, step, lambda s: s["distance"])


def _lines(docs: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return rows.where(F.trim("line") != "").withColumn("line_id", F.xxhash64("line"))


def similar_lines(docs: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``(a, b)``, the ids of different lines at most ``edits`` apart, each pair once. A line's id is its XXH64.

    Copies of a line become one before it is filed. Lines that meet are first compared by their letters, within
    the join, so that many variants of one line give few pairs.
    """
    long = _lines(docs).withColumn("n", F.length("line")).where(F.col("n") >= max(least_chars, edits + 1))
    keys = _keys(F.col("line"), F.col("n"), edits)
    lines = long.select("line_id", F.struct(_letter_counts(F.col("line")).alias("letters"), F.array(*[k for k, _ in keys]).alias("keys")).alias("x"))
    lines = lines.groupBy("line_id").agg(F.any_value("x").alias("x"))
    own = F.array(*[F.col("x.keys")[i] for i, (_, filed) in enumerate(keys) if filed])
    filed = lines.select(F.explode(own).alias("key"), F.col("line_id").alias("a"), F.col("x.letters").alias("of_a"))
    sought = lines.select(F.explode("x.keys").alias("key"), F.col("line_id").alias("b"), F.col("x.letters").alias("of_b"))
    alike = (F.col("a") != F.col("b")) & (_least_edits_twice(F.col("of_a"), F.col("of_b")) <= 2 * edits)
    met = filed.join(sought, (filed["key"] == sought["key"]) & alike).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    met = save_at(met, f"{run_folder(docs.sparkSession, 'lines')}/met")
    ids = met.select(F.explode(F.array("a", "b")).alias("line_id")).distinct()
    ids = F.broadcast(ids) if met.count() * 2 <= BROADCAST_LINES else ids
    texts = long.select("line_id", "line").join(ids, "line_id", "left_semi").distinct()
    pairs = met.join(texts.select(F.col("line_id").alias("a"), F.col("line").alias("x")), "a").join(
        texts.select(F.col("line_id").alias("b"), F.col("line").alias("y")), "b"
    )
    return pairs.where(within_edits(F.col("x"), F.col("y"), edits)).select("a", "b")


def repeated_lines(docs: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``(doc_id, n_lines, repeats)``: for each doc_id its lines and the numbers of those that repeat an earlier line.

    Lines repeat if they are equal or linked by ``similar_lines``, directly or through others; the
    first by doc_id and line number stays. Blank lines don't count. NULL and empty texts have no lines.
    """
    folder = run_folder(docs.sparkSession, "line_groups")
    links = save_at(similar_lines(docs, edits, least_chars), f"{folder}/links")
    groups = connected_components(links, "a", "b")
    lines = _lines(docs).select("doc_id", "line_no", "line_id")
    lines = save_at(
        lines.join(groups, F.col("line_id") == F.col("node"), "left").select("doc_id", "line_no", F.coalesce("component", "line_id").alias("line_id")),
        f"{folder}/lines",
    )
    place = F.struct("doc_id", "line_no")
    first = lines.groupBy("line_id").agg(F.min(place).alias("first"))
    marked = join_back(lines, first, ["line_id"], "first").withColumn("again", place != F.col("first"))
    found = marked.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sort_array(F.collect_list(F.when(F.col("again"), F.col("line_no")))).alias("repeats")
    )
    return docs.select("doc_id").distinct().join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("repeats", F.array().cast("array<int>")).alias("repeats")
    )
