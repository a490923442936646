"""Exact measures: half-cent medians, guarded ratios, age shares and correlation edge cases."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from staystar.functions.measures import median_of_cents, pct_change, per_unit, percent, to_cents
from staystar.plans import silver
from staystar.plans.analyses import pearson

D = Decimal


def test_median_rounds_half_cents_up(spark):
    df = spark.createDataFrame([(D("100.01"),), (D("100.02"),)], "p decimal(10,2)")
    assert df.agg(median_of_cents(to_cents("p"))).first()[0] == D("100.02")


def test_ratios(spark):
    df = spark.createDataFrame([(1, 3, 10, 15), (0, 0, 0, 5)], "a long, b long, prev long, cur long")
    rows = df.select(percent("a", "b").alias("p"), pct_change("cur", "prev").alias("c"),
                     per_unit(F.col("a").cast("decimal(14,2)"), "b", default_when_empty=F.lit(0)).alias("u")
                     ).collect()
    assert (rows[0].p, rows[0].c, rows[0].u) == (D("33.33"), D("50.00"), D("0.33"))
    assert (rows[1].p, rows[1].c, rows[1].u) == (None, None, D("0.00"))


def test_age_shares_null_for_zero_population_or_missing_band(spark):
    cols = ["lga_code", "total_population_person", *silver.POPULATION_BANDS]
    full = ["LGA1", "110"] + ["10"] * 11
    zero = ["LGA2", "0"] + ["0"] * 11
    gap = ["LGA3", "110", None] + ["10"] * 10
    df = spark.createDataFrame([full, zero, gap], ", ".join(f"{c} string" for c in cols))
    got = {r.lga_code: r for r in silver.age_band_shares(df).collect()}
    assert (got[1].pct_age_0_19, got[1].pct_age_45_64) == (D("27.3"), D("18.2"))
    assert got[2].pct_age_0_19 is None
    assert got[3].pct_age_0_19 is None and got[3].pct_age_20_44 == D("27.3")


def test_pearson_edges(spark):
    const = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (None, 3.0)], "x double, y double")
    r = pearson(const, "x", "y").first()
    assert r.correlation_coefficient is None and r.data_points == 3
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "x double, y double")
    assert abs(pearson(line, "x", "y").first().correlation_coefficient - 1.0) < 1e-12


def test_large_group_means_are_rounded_once(spark):
    from pyspark.sql import functions as F

    from staystar.functions.measures import decimal_mean, exact_mean

    cents = spark.range(20_001).select(F.when(F.col("id") < 9_999, 0.01).otherwise(0).cast("decimal(10,2)").alias("x"))
    total = cents.agg(F.sum("x").alias("s"), F.count("x").alias("n")).select(exact_mean("s", "n", "decimal(10,2)")).first()[0]
    assert str(total) == str(cents.agg(decimal_mean("x", 2, "decimal(10,2)")).first()[0]) == "0.00"
