"""Secrets in documents, and how widely each is known.

Patterns find candidates. A key that many owners have in their files is an
example from a manual or a test; one that a single owner has looks live. So
hashes of the candidates are counted over the whole corpus by distinct
repositories and owners. A value that follows a label such as ``password`` in one document is
also found where it stands without one. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.operators.relational import join_back
from cartpath.sources.tables import run_folder, save_at

#: Kind: pattern, group with the secret, its least length.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

#: Values that could be keys, with letters and digits, as they stand between other characters.
UNLABELLED = r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])(?=[0-9+/_.=-]*[A-Za-z])[A-Za-z0-9+/_.=-]{12,}", 0, 12

#: A secret that so many owners share, or that stands in so many repositories, counts as an example.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 3, 20


def _spans(text: Column, place: int, kind: str, rule: tuple[str, int, int]) -> Column:
    """All matches of a kind with their places: text between matches and matches take turns, so lengths add up."""
    pattern, group, least = rule
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("between"), matches.alias("match"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")
    )
    nothing = F.expr("cast(array() as array<struct<start: int, place: int, stop: int, kind: string, secret: string>>)")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["between"])
        stop = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(place).alias("place"), stop.alias("stop"), F.lit(kind).alias("kind"), F.sha2(part["value"], 256).alias("secret")
        )
        long_enough = F.length(part["value"]) >= least  # NULL after the last match
        return F.struct(stop.alias("at"), F.when(long_enough, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(nothing)


def find_secrets(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``, spans in order of their start.

    A span has ``start`` and ``stop`` in characters, its ``kind``, the SHA-256
    of the ``secret``, the ``repositories`` and ``owners`` that have it anywhere, and
    ``example``, true if many owners or repositories do. Where one place matches two kinds, both
    are listed. Kind ``known`` is a value without a label that has one elsewhere; plain words and numbers
    are left out, and so is what lies within another span. NULL and empty texts have no spans; a NULL repository or owner isn't counted.
    """
    folder, text = run_folder(docs.sparkSession, "secrets"), F.coalesce("text", F.lit(""))
    spans = F.sort_array(F.concat(*[_spans(text, i, kind, rule) for i, (kind, rule) in enumerate(PATTERNS.items())]))
    rows = docs.select(
        "doc_id", repository.cast("string").alias("repository"), owner.cast("string").alias("owner"), spans.alias("spans"), _spans(text, len(PATTERNS), "known", UNLABELLED).alias("bare")
    )
    apart = F.filter("bare", lambda x: ~F.exists("spans", lambda s: (s["start"] <= x["start"]) & (s["stop"] >= x["stop"])))
    found = save_at(rows.withColumn("bare", apart).withColumn("row", F.monotonically_increasing_id()), f"{folder}/spans")

    def single(column: str) -> DataFrame:
        return found.select("row", "repository", "owner", F.explode(column).alias("span")).withColumn("secret", F.col("span.secret"))

    labelled = single("spans").where(F.col("span.kind") == "assign").select("secret", F.lit(True).alias("labelled")).distinct()
    bare = join_back(single("bare"), labelled, ["secret"], "labelled").drop("labelled")
    every = save_at(single("spans").unionByName(bare), f"{folder}/single")
    # Each step adds up before rows move, and what is joined back has a row for each secret, so a key that stands in a third of all files is no burden.
    by_owner = every.select("secret", "repository", "owner").distinct().groupBy("secret", "owner").agg(F.count("repository").alias("repositories"))
    spread = by_owner.groupBy("secret").agg(F.struct(F.sum("repositories").alias("repositories"), F.count("owner").alias("owners")).alias("known"))
    repositories, owners = F.col("known.repositories"), F.col("known.owners")
    span = F.struct(
        *[F.col(f"span.{x}").alias(x) for x in ("start", "place", "stop", "kind")],
        "secret", repositories.alias("repositories"), owners.alias("owners"),
        ((owners >= EXAMPLE_OWNERS) | (repositories >= EXAMPLE_REPOSITORIES)).alias("example"),
    )
    judged = join_back(every, spread, ["secret"], "known").groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("judged"))
    none = F.expr("array()").cast(judged.schema["judged"].dataType)
    return found.join(judged, "row", "left").select("doc_id", F.coalesce("judged", none).alias("spans"))
