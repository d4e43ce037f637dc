"""What differs between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame, key: str, ignore: Sequence[str] = ()) -> DataFrame:
    """Keys that are not the same in both versions: ``key``, ``change`` and ``changed_columns``.

    ``change`` is ``added``, ``removed`` or ``changed``; only the last has the names of the columns that differ, in
    the table's order. NULL equals NULL, columns in ``ignore`` don't count, and a key's rows must otherwise be copies.
    Both versions are dealt by key once and reduced to a row a key; nothing is joined.
    """
    columns = [c for c in before.columns if c != key and c not in ignore]
    sides = [rows.select(key, F.lit(i).alias("version"), F.struct(*columns).alias("row")) for i, rows in enumerate((before, after))]
    both = sides[0].unionByName(sides[1]).groupBy(key)
    both = both.agg(*[F.any_value(F.when(F.col("version") == i, F.col("row")), ignoreNulls=True).alias(name) for i, name in enumerate(("old", "new"))])
    differ = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differ) > 0, "changed")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        key, "change", F.when(F.col("change") == "changed", differ).alias("changed_columns")
    )
