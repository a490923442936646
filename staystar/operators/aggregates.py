"""Generic grouped measures used by the marts and analyses.

All of them are single aggregations (with map-side partial aggregation),
or windows over rows that are already aggregated, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staystar.functions.measures import percent


def distinct_per_group(df: DataFrame, keys: Sequence[str], value: str, out: str,
                       where: Column | None = None) -> DataFrame:
    """Exact distinct count of ``value`` per group (optionally over rows matching ``where``).

    Rows are first combined per (group, value), so the count needs no
    expanded distinct aggregate and a hot group is reduced map-side.
    """
    rows = df if where is None else df.where(where)
    return (rows.select(*keys, value).where(F.col(value).isNotNull()).distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias(out)))


def groups_by_cardinality(df: DataFrame, key: str, of: str, predicate) -> DataFrame:
    """Groups of ``key`` whose distinct count of ``of`` satisfies ``predicate`` (a HAVING clause).

    Returns (key, n) where n is that distinct count.
    """
    counts = distinct_per_group(df, [key], of, "n")
    return counts.where(predicate(F.col("n")))


def share_of_total(df: DataFrame, value: str, out: str = "percentage") -> DataFrame:
    """Each row's percentage of the column total, to 2 places.

    A window over the whole input: use it on aggregated rows only.
    """
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(out, percent(F.col(value), total))


def threshold_coverage(df: DataFrame, keys: Sequence[str], value: str, threshold: str,
                       total_out: str, covered_out: str, pct_out: str) -> DataFrame:
    """Per group: rows, rows with ``value >= threshold`` and their percentage.

    A NULL threshold or value counts as not covered.
    """
    covered = F.coalesce(F.col(value) >= F.col(threshold), F.lit(False))
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(total_out),
                                F.count_if(covered).cast("bigint").alias(covered_out))
    return out.withColumn(pct_out, percent(covered_out, total_out))
