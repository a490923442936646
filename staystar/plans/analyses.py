"""Business analyses over the trailing twelve months of the fact.

Every analysis first keeps the fact rows of the ``n`` months ending at the
latest month in the data, then aggregates.  Rankings and shares run only
on already-aggregated rows (a few hundred LGAs or neighbourhoods), so their
unpartitioned windows stay small whatever the fact size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staystar.functions import parsing as P
from staystar.operators.aggregates import (distinct_per_group, share_of_total,
                                           threshold_coverage)
from staystar.operators.joins import restrict_to_keys, trailing_months
from staystar.operators.ranking import best_per_group, rank_both_ends, top_and_bottom, top_k
from staystar.plans import silver
from staystar.plans.star import Dimensions, known

CONCENTRATED = "Concentrated (Single LGA)"
DISTRIBUTED = "Distributed (Multiple LGAs)"


def _active_listings(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct active listings per key, combined per (key, listing) first."""
    return distinct_per_group(rows, keys, "listing_id", "active_listings", where=F.col("active_flag"))


def revenue_per_active(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue over the window divided by distinct active listings (NULL when none).

    Revenue counts every row, repeated fact rows included.  The distinct
    count is a separate combine per (key, listing) instead of an expanded
    distinct aggregate; both sides are one row per key.
    """
    revenue = rows.groupBy(*keys).agg(F.sum("revenue_active").alias("revenue"))
    active = _active_listings(rows, keys)
    cond = [revenue[k].eqNullSafe(active[k]) for k in keys]
    return (revenue.join(active, cond, "left")
            .select(*[revenue[k] for k in keys], "revenue",
                    F.coalesce("active_listings", F.lit(0)).cast("bigint").alias("active_listings"))
            .withColumn("rev_per_active_exact",
                        F.try_divide(F.col("revenue"),
                                     F.nullif(F.col("active_listings"), F.lit(0)).cast("decimal(20,0)"))))


def named_lgas(dims: Dimensions) -> DataFrame:
    """One row per LGA id; a code listed under several names takes the first by spelling."""
    return dims.lga.groupBy("lga_dim_id").agg(F.min("lga_code").alias("lga_code"), F.min("lga_name").alias("lga_name"))


def lga_revenue_per_active(fact: DataFrame, dims: Dimensions, months: int = 12) -> DataFrame:
    """Revenue per active listing for each known listing LGA over the trailing window."""
    window = known(trailing_months(fact, n=months), "listing_lga_dim_id")
    per_lga = revenue_per_active(window.withColumnRenamed("listing_lga_dim_id", "lga_dim_id"),
                                 ["lga_dim_id"])
    return per_lga.join(named_lgas(dims), "lga_dim_id", "inner").select(
        "lga_dim_id", "lga_code", "lga_name", F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        "active_listings", F.col("rev_per_active_exact").cast("double").alias("rev_per_active"),
        "rev_per_active_exact")


def lga_revenue_extremes(fact: DataFrame, dims: Dimensions, g01: DataFrame, g02: DataFrame,
                         k: int = 3, min_active: int = 50, months: int = 12) -> DataFrame:
    """Top and bottom ``k`` LGAs by revenue per active listing, with their demographics.

    Only LGAs with more than ``min_active`` active listings compete.  With
    fewer than 2k of them an LGA can appear twice, labelled as top both times.
    """
    eligible = lga_revenue_per_active(fact, dims, months).where(F.col("active_listings") > min_active)
    ranked = rank_both_ends(eligible, "rev_per_active_exact", ["lga_code"])
    picked = top_and_bottom(ranked, k, f"Top {k}", f"Bottom {k}")
    profile = silver.lga_age_profile(g01, g02).withColumnRenamed("lga_code", "_code")
    joined = picked.join(profile, P.digits_code(picked["lga_code"]) == profile["_code"], "left")
    return joined.orderBy("rank_desc").select(
        "category", "lga_name", "lga_code",
        F.round("rev_per_active_exact", 2).cast("decimal(38,2)").alias("rev_per_active_listing"),
        *silver.AGE_GROUPS.keys(), "median_age", "avg_household_size")


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson correlation over rows with both values, and the count of all rows.

    NULL (not an error) with fewer than two pairs or a constant variable.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x).cast("double"))
    ys = F.when(both, F.col(y).cast("double"))
    return df.agg(
        F.count(F.lit(1)).alias("data_points"),
        F.regr_sxy(ys, xs).alias("_sxy"), F.regr_sxx(ys, xs).alias("_sxx"),
        F.regr_syy(ys, xs).alias("_syy"),
    ).select(
        F.try_divide(F.col("_sxy"), F.nullif(F.sqrt(F.col("_sxx") * F.col("_syy")), F.lit(0.0)))
        .alias("correlation_coefficient"),
        F.col("data_points").cast("bigint"))


def age_revenue_correlation(fact: DataFrame, dims: Dimensions, g02: DataFrame,
                            months: int = 12) -> DataFrame:
    """Correlation between an LGA's median age and neighbourhood revenue per active listing."""
    window = known(known(trailing_months(fact, n=months), "listing_lga_dim_id"), "neighbourhood_dim_id")
    rows = (window
            .join(dims.neighbourhood.select("neighbourhood_dim_id", "listing_neighbourhood"),
                  "neighbourhood_dim_id", "inner")
            .join(named_lgas(dims).select(F.col("lga_dim_id").alias("listing_lga_dim_id"), "lga_code"),
                  "listing_lga_dim_id", "inner"))
    points = (revenue_per_active(rows, ["listing_neighbourhood", "lga_code"])
              .where(F.col("revenue").isNotNull()))
    census = silver.census_medians(g02).select(
        P.digits_code("lga_code").alias("_code"), F.col("median_age").cast("decimal(18,4)").alias("x"))
    data = points.join(census, P.digits_code(points["lga_code"]) == census["_code"], "inner")
    return pearson(data.withColumn("y", F.col("rev_per_active_exact")), "x", "y")


def best_listing_configuration(fact: DataFrame, dims: Dimensions, k: int = 5,
                               months: int = 12) -> DataFrame:
    """For the top ``k`` neighbourhoods by revenue per active listing, the configuration with most stays."""
    window = known(trailing_months(fact, n=months), "neighbourhood_dim_id").join(
        dims.neighbourhood.select("neighbourhood_dim_id", "listing_neighbourhood"),
        "neighbourhood_dim_id", "inner")
    ranked = revenue_per_active(window, ["listing_neighbourhood"])
    top = top_k(ranked, "rev_per_active_exact", k, ["listing_neighbourhood"]).select("listing_neighbourhood")
    # ``top`` holds k rows: a broadcast bounded by the parameter.
    configs = (known(restrict_to_keys(window, F.broadcast(top), ["listing_neighbourhood"]), "property_dim_id")
               .join(dims.property.select("property_dim_id", "property_type", "room_type", "accommodates"),
                     "property_dim_id", "inner")
               .groupBy("listing_neighbourhood", "property_type", "room_type", "accommodates")
               .agg(F.sum("total_stays_active").alias("predicted_highest_stays")))
    best = best_per_group(configs, ["listing_neighbourhood"], "predicted_highest_stays",
                          ["property_type", "room_type", "accommodates"])
    return best.orderBy("listing_neighbourhood").select(
        "listing_neighbourhood", "property_type", "room_type", "accommodates",
        F.col("predicted_highest_stays").cast("bigint"))


def _host_column(fact: DataFrame, dims: Dimensions, by_host_id: bool) -> DataFrame:
    """Add ``host`` - the host version id, or the real host id behind it."""
    if not by_host_id:
        return fact.withColumn("host", F.col("host_dim_id"))
    ids = dims.host.select("host_dim_id", F.col("host_id").cast("string").alias("host"))
    return known(fact, "host_dim_id").join(ids, "host_dim_id", "inner")


def host_concentration(fact: DataFrame, dims: Dimensions, by_host_id: bool = False,
                       months: int = 12) -> DataFrame:
    """Share of multi-listing hosts whose active listings sit in one LGA versus several.

    By default a host is a host version (so a host counts about once per
    month and '-1' is a host); ``by_host_id`` counts real host ids.
    """
    window = known(trailing_months(fact, n=months), "listing_lga_dim_id").where("active_flag")
    rows = _host_column(window, dims, by_host_id)
    listings = distinct_per_group(rows, ["host"], "listing_id", "listings")
    lgas = distinct_per_group(rows, ["host"], "listing_lga_dim_id", "lgas")
    # Both sides are keyed and partitioned by host, so the join adds no shuffle.
    per_host = listings.where(F.col("listings") > 1).join(lgas, "host", "inner")
    typed = per_host.withColumn(
        "distribution_type", F.when(F.col("lgas") == 1, F.lit(CONCENTRATED)).otherwise(F.lit(DISTRIBUTED)))
    counts = typed.groupBy("distribution_type").agg(F.count(F.lit(1)).cast("bigint").alias("host_count"))
    # At most two rows: the grand total is a window over the aggregate, never over hosts.
    return share_of_total(counts, "host_count").select("distribution_type", "host_count", "percentage")


def mortgage_coverage(fact: DataFrame, dims: Dimensions, g02: DataFrame, by_host_id: bool = False,
                      months: int = 12) -> DataFrame:
    """Per LGA, how many single-listing hosts earn at least a year of the median mortgage.

    A single host has exactly one distinct active listing in the window.
    Its revenue sums all its window rows with a known listing LGA; the code
    and name are independent maxima.
    """
    window = _host_column(trailing_months(fact, n=months), dims, by_host_id)
    # Rows are combined per host and listing, then per host, so a host with many rows stays small.
    located = window.join(dims.lga.groupBy(F.col("lga_dim_id").alias("listing_lga_dim_id")).agg(
        F.max("lga_code").alias("lga_code"), F.max("lga_name").alias("lga_name")), "listing_lga_dim_id", "left")
    per_listing = located.groupBy("host", "listing_id").agg(
        F.bool_or("active_flag").alias("active"), F.max("lga_code").alias("lga_code"), F.max("lga_name").alias("lga_name"),
        F.sum(F.when(F.col("lga_code").isNotNull(), F.col("revenue_active"))).alias("revenue"))
    revenue = (per_listing.groupBy("host")
               .agg(F.count_if("active").alias("listings"), F.max("lga_code").alias("lga_code"),
                    F.max("lga_name").alias("lga_name"), F.sum("revenue").alias("revenue"))
               .where((F.col("listings") == 1) & F.col("lga_code").isNotNull() & F.col("host").isNotNull()))
    mortgage = silver.census_medians(g02).select(
        P.digits_code("lga_code").alias("_code"),
        (F.col("median_mortgage_repay_monthly").cast("decimal(18,4)") * F.lit(12)).alias("_annual"))
    joined = revenue.join(mortgage, P.digits_code(revenue["lga_code"]) == mortgage["_code"],
                          "inner")
    out = threshold_coverage(joined, ["lga_name"], "revenue", "_annual",
                             "total_single_hosts", "hosts_covering_mortgage", "pct_covering")
    return out.orderBy(F.col("pct_covering").desc_nulls_first(), F.col("lga_name").asc_nulls_last())


REGRESSION_FEATURES = ["median_age", "avg_household_size", "median_weekly_household_income",
                       "pct_age_65_plus"]


def revenue_demographics_regression(spark: SparkSession, fact: DataFrame, dims: Dimensions,
                                    g01: DataFrame, g02: DataFrame, months: int = 12) -> DataFrame:
    """Ordinary least squares of LGA revenue per active listing on census demographics.

    Spark computes the sufficient statistics (the cross-products of the
    design matrix and the label) in one aggregation; only that fixed-size
    (terms x terms) summary reaches the driver, where the normal equations
    are solved.  Output: one row per term with its coefficient, the fit's
    R squared and the number of training rows.
    """
    label = lga_revenue_per_active(fact, dims, months).where(F.col("rev_per_active").isNotNull())
    profile = silver.lga_age_profile(g01, g02).select("lga_code", "median_age", "avg_household_size",
                                                       "pct_age_65_plus")
    income = silver.census_medians(g02).select(
        P.digits_code("lga_code").alias("_code"),
        F.col("median_weekly_household_income").cast("decimal(18,4)").alias("median_weekly_household_income"))
    rows = (label.join(profile, P.digits_code(label["lga_code"]) == profile["lga_code"], "inner")
            .join(income, profile["lga_code"] == income["_code"], "inner")
            .select(F.col("rev_per_active").alias("y"),
                    *[F.col(f).cast("double").alias(f) for f in REGRESSION_FEATURES])
            .dropna())
    terms = ["intercept", *REGRESSION_FEATURES]
    xs = [F.lit(1.0)] + [F.col(f) for f in REGRESSION_FEATURES]
    sums = [F.count(F.lit(1)).alias("n"), F.sum(F.col("y") * F.col("y")).alias("yy")]
    for i, xi in enumerate(xs):
        sums.append(F.sum(xi * F.col("y")).alias(f"xy{i}"))
        for j in range(i, len(xs)):
            sums.append(F.sum(xi * xs[j]).alias(f"xx{i}_{j}"))
    stats = rows.agg(*sums).first()
    n = int(stats["n"])
    p = len(terms)
    coefs: list[float | None] = [None] * p
    r2 = None
    if n >= p:
        xtx = np.empty((p, p))
        for i in range(p):
            for j in range(i, p):
                xtx[i, j] = xtx[j, i] = stats[f"xx{i}_{j}"]
        xty = np.array([stats[f"xy{i}"] for i in range(p)])
        beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
        sse = float(stats["yy"] - 2 * beta @ xty + beta @ xtx @ beta)
        sst = float(stats["yy"] - xty[0] ** 2 / n)
        coefs = [float(b) for b in beta]
        r2 = 1.0 - sse / sst if sst > 0 else None
    schema = T.StructType([T.StructField("term", T.StringType()),
                           T.StructField("coefficient", T.DoubleType()),
                           T.StructField("r2", T.DoubleType()),
                           T.StructField("n_rows", T.LongType())])
    return spark.createDataFrame([(t, c, r2, n) for t, c in zip(terms, coefs)], schema)


def room_type_revenue_by_lga(fact: DataFrame, dims: Dimensions, months: int = 12) -> DataFrame:
    """Revenue per active listing by listing LGA and room type over the trailing window.

    Compares entire homes, private, shared and hotel rooms region by region.
    Rows with an unknown listing LGA or property version are left out (inner
    joins); revenue counts every row and active listings are distinct.
    """
    window = known(known(trailing_months(fact, n=months), "listing_lga_dim_id"), "property_dim_id")
    rows = (window
            .join(dims.property.select("property_dim_id", "room_type"), "property_dim_id", "inner")
            .join(named_lgas(dims).select(F.col("lga_dim_id").alias("listing_lga_dim_id"), "lga_name"),
                  "listing_lga_dim_id", "inner"))
    per = revenue_per_active(rows, ["lga_name", "room_type"])
    return per.select("lga_name", "room_type", F.col("active_listings"),
                      F.col("revenue").cast("decimal(22,2)").alias("revenue"),
                      F.round("rev_per_active_exact", 2).cast("decimal(22,2)").alias("rev_per_active_listing"))
