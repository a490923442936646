"""Ordering and top-1-per-key operators.

``latest_per_key`` is written as ``row_number() == 1`` over a window, which
Spark plans as a ``WindowGroupLimit``: a partial top-1 per key runs on the
map side before the shuffle and a final one after it, so even a key holding
a large share of the rows sends at most one row per map partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first in ``order`` (give a total order to be deterministic)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def best_per_group(df: DataFrame, keys: Sequence[str], metric: str,
                   tie_break: Sequence[str]) -> DataFrame:
    """The highest ``metric`` row per group, NULL metrics last, ties by ``tie_break`` ascending."""
    return latest_per_key(df, keys, [F.col(metric).desc_nulls_last(), *asc_nulls_last(tie_break)])


def top_k(df: DataFrame, metric: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """Top ``k`` rows by ``metric`` descending, NULLs last (planned as TakeOrderedAndProject)."""
    return df.orderBy(F.col(metric).desc_nulls_last(), *asc_nulls_last(tie_break)).limit(k)


def rank_both_ends(df: DataFrame, metric: str, tie_break: Sequence[str]) -> DataFrame:
    """Add ``rank_desc`` and ``rank_asc`` row numbers over the whole (already aggregated) input."""
    tb = asc_nulls_last(tie_break)
    return (df
            .withColumn("rank_desc", F.row_number().over(
                Window.orderBy(F.col(metric).desc_nulls_last(), *tb)))
            .withColumn("rank_asc", F.row_number().over(
                Window.orderBy(F.col(metric).asc_nulls_last(), *tb))))


def top_and_bottom(ranked: DataFrame, k: int, top_label: str, bottom_label: str) -> DataFrame:
    """Union-all of the top ``k`` and bottom ``k`` rows; an item in both appears twice.

    Each copy is labelled ``top_label`` when it is within the top ``k``.
    """
    label = F.when(F.col("rank_desc") <= k, F.lit(top_label)).otherwise(F.lit(bottom_label))
    top = ranked.where(F.col("rank_desc") <= k)
    bottom = ranked.where(F.col("rank_asc") <= k)
    return top.unionByName(bottom).withColumn("category", label)


def _reversed(col: Column, data_type) -> Column:
    """A value whose ascending order is the descending order of ``col`` (non-NULL inputs)."""
    from pyspark.sql import types as T

    if isinstance(data_type, T.StringType):
        # Complement every byte (as hex nibbles) and end with a mark above any hex digit,
        # so a prefix sorts after its extensions: byte order exactly reversed.
        hexed = F.hex(F.encode(col, "UTF-8"))
        return F.concat(F.translate(hexed, "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))
    if isinstance(data_type, T.BooleanType):
        return ~col
    if isinstance(data_type, T.DateType):
        return -F.unix_date(col)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(col.cast("timestamp"))
    return -col


def max_wins_key(df: DataFrame, spec: Sequence[tuple[str, str]]) -> Column:
    """An orderable struct whose maximum is the first row of an ORDER BY.

    ``spec`` lists (column, direction) with direction one of 'desc_nulls_first',
    'desc_nulls_last' or 'asc_nulls_last'.  ``max`` over the key (or over a
    struct led by it) then picks the winning row with an ordinary, mergeable
    aggregate, which streaming state stores and map-side combine both
    support, unlike a window.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for name, direction in spec:
        c = F.col(name)
        if direction == "desc_nulls_first":
            parts += [c.isNull(), c]
        elif direction == "desc_nulls_last":
            parts += [c.isNotNull(), c]
        elif direction == "asc_nulls_last":
            parts += [c.isNotNull(), _reversed(c, types[name])]
        else:
            raise ValueError(direction)
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def best_row_per_key(df: DataFrame, keys: Sequence[str], spec: Sequence[tuple[str, str]],
                     columns: Sequence[str]) -> DataFrame:
    """One row per key chosen by ``spec`` as a plain ``max`` aggregation (stream-friendly)."""
    packed = F.struct(max_wins_key(df, spec).alias("o"), F.struct(*columns).alias("r"))
    return (df.groupBy(*keys).agg(F.max(packed).alias("_best"))
            .select(*[F.col(f"_best.r.{c}").alias(c) for c in columns]))
