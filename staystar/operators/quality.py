"""Declared data tests as DataFrames of offending rows or values.

Each check returns a small DataFrame; an empty one (or a zero count) passes.
A whole suite is one union of per-check aggregates, so it runs as a single
Spark job whose scans of a shared relation are reused.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityError(RuntimeError):
    """Raised when a build's data tests fail and the build must stop."""


def null_counts(df: DataFrame, relation: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: (relation, column_name, null_rows), from a single aggregation."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(columns)])
    stack = ", ".join(f"'{c}', `_{i}`" for i, c in enumerate(columns))
    return agg.selectExpr(f"'{relation}' AS relation",
                          f"stack({len(columns)}, {stack}) AS (column_name, null_rows)")


def key_tests(df: DataFrame, relation: str, key: str) -> DataFrame:
    """The report's rows for ``not_null`` and ``unique`` of one key, from a single pass over ``df``."""
    counted = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    failures = counted.agg(F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0)).alias("_nulls"),
                           F.count_if(F.col("_key").isNotNull() & (F.col("_n") > 1)).alias("_repeated"))
    return failures.selectExpr(f"'{relation}' AS relation",
                               f"stack(2, 'not_null:{key}', _nulls, 'unique:{key}', _repeated) AS (check, failures)")


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def duplicate_values(df: DataFrame, relation: str, key: Column | str) -> DataFrame:
    """(relation, key_value, occurrences) for non-NULL keys occurring more than once."""
    k = F.col(key) if isinstance(key, str) else key
    return (df.select(k.cast("string").alias("key_value")).where(F.col("key_value").isNotNull())
            .groupBy("key_value").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(relation).alias("relation"), "key_value", "occurrences"))


def composite_key(*cols: str, sep: str = "-") -> Column:
    """Parts joined by ``sep``; NULL when any part is NULL (such rows are skipped)."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts)


def orphan_keys(child: DataFrame, col: str, parent: DataFrame, field: str,
                exempt: Sequence[str] = ()) -> DataFrame:
    """(fk_column, orphan_value, orphan_rows): non-NULL child keys with no parent row.

    Child rows are counted per key before the join, so only distinct keys are
    sent to it; the output has at most one row per distinct orphan value.
    """
    rows = child.where(F.col(col).isNotNull())
    if exempt:
        rows = rows.where(~F.col(col).isin(list(exempt)))
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    counted = rows.groupBy(F.col(col).alias("orphan_value")).agg(F.count(F.lit(1)).alias("orphan_rows"))
    return (counted.join(keys, counted["orphan_value"] == keys["_parent_key"], "left_anti")
            .select(F.lit(col).alias("fk_column"), "orphan_value", "orphan_rows"))


def bad_values(df: DataFrame, relation: str, col: str, accepted: Sequence) -> DataFrame:
    """(relation, column_name, bad_rows): rows outside ``accepted``; NULL passes."""
    c = F.col(col)
    return df.agg(F.count_if(c.isNotNull() & ~c.isin(list(accepted))).alias("bad_rows")).select(
        F.lit(relation).alias("relation"), F.lit(col).alias("column_name"), F.col("bad_rows").cast("bigint"))


@dataclass(frozen=True)
class Check:
    relation: str
    name: str
    failures: DataFrame  # one row with column ``failures``


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def report(checks: Sequence[Check]) -> DataFrame:
    """Union of checks as (relation, check, failures, passed)."""
    out = None
    for c in checks:
        row = c.failures.select(F.lit(c.relation).alias("relation"), F.lit(c.name).alias("check"),
                                F.col("failures").cast("bigint"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("passed", F.col("failures") == 0)


def enforce(report_rows: list, context: str = "build") -> None:
    """Raise ``QualityError`` naming every failed check of a collected report."""
    failed = [f"{r['relation']} {r['check']} ({r['failures']})" for r in report_rows if not r["passed"]]
    if failed:
        raise QualityError(f"{context} stopped: data tests failed: " + "; ".join(failed))


def row_count_report(relations: dict[str, DataFrame]) -> DataFrame:
    """Labelled row counts, sorted by relation name."""
    out = None
    for name in sorted(relations):
        row = relations[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("relation"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out.orderBy("relation")


def min_rows_gate(counts: DataFrame, minimums: dict[str, int]) -> DataFrame:
    """(relation, row_count, minimum, ok) for each relation with a minimum."""
    spark = counts.sparkSession
    mins = spark.createDataFrame([(k, int(v)) for k, v in minimums.items()], "relation string, minimum bigint")
    # One row per checked relation: a broadcast bounded by the configuration.
    return (counts.join(F.broadcast(mins), "relation", "inner")
            .select("relation", "row_count", "minimum", (F.col("row_count") >= F.col("minimum")).alias("ok"))
            .orderBy("relation"))
