"""Join operators: as-of dimension lookups, windows anchored on the data, semi joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_MEMBER = "-1"


def point_in_time_join(facts: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]],
                       ts: str, dim_id: str, out: str | None = None) -> DataFrame:
    """Left as-of join: attach the id of the dimension version valid at ``facts[ts]``.

    ``on`` pairs fact columns with dimension columns compared with plain
    equality (a NULL never matches).  A version matches when
    ``valid_from <= ts < coalesce(valid_to, +inf)``; a miss gives the unknown
    member '-1'.  The equality keys make this a hash or sort-merge join with
    a residual range condition, never a nested loop; its cost per fact row
    grows with the number of versions of one key, not with the dimension.
    """
    out = out or dim_id
    d = dim.select(*[F.col(dc).alias(f"_d{i}") for i, (_, dc) in enumerate(on)],
                   F.col("valid_from").alias("_d_from"), F.col("valid_to").alias("_d_to"),
                   F.col(dim_id).alias("_d_id"))
    cond = None
    for i, (fc, _) in enumerate(on):
        c = facts[fc] == d[f"_d{i}"]
        cond = c if cond is None else cond & c
    cond = cond & (d["_d_from"] <= facts[ts]) & (
        d["_d_to"].isNull() | (facts[ts] < d["_d_to"]))
    joined = facts.join(d, cond, "left")
    return joined.select(*facts.columns, F.coalesce(F.col("_d_id"), F.lit(UNKNOWN_MEMBER)).alias(out))


def trailing_months(df: DataFrame, month_col: str = "fact_month", n: int = 12) -> DataFrame:
    """Rows whose month lies in the ``n`` months ending at the latest month in the data.

    The window is anchored on ``max(month_col)``, never on today's date.  The
    latest month is fetched first (one small aggregate) and the window is
    applied as a filter on literals, so a fact stored partitioned by month
    is pruned to the window's partitions at the scan.
    """
    latest = df.agg(F.max(month_col)).first()[0]
    if latest is None:
        return df.where(F.lit(False))
    hi = F.lit(latest)
    lo = F.add_months(F.trunc(hi, "month"), -(n - 1))
    return df.where(F.col(month_col).between(lo, hi))


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi join: rows of ``df`` whose key appears in ``keys``."""
    return df.join(keys.select(*on), list(on), "left_semi")
