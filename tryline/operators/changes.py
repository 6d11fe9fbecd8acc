"""What differs between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` whose rows differ between two tables of equal columns, repeats
    counted and NULL equal to NULL, with the rows of each side.

    Equal rows are counted together in one shuffle; the tables are never joined."""
    def marked(rows: DataFrame, old: int) -> DataFrame:
        return rows.select(*before.columns, F.lit(old).alias("_old"), F.lit(1 - old).alias("_new"))

    counts = marked(before, 1).unionByName(marked(after, 0)).groupBy(*before.columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    totals = counts.groupBy(key).agg(
        F.sum("_old").alias("rows_before"), F.sum("_new").alias("rows_after"), F.max(F.col("_old") != F.col("_new")).alias("_differs")
    )
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return totals.where("_differs").select(key, change.alias("change"), "rows_before", "rows_after")
