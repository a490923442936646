"""Datasets behind the dashboard tiles and charts, with optional equality filters.

Each function reads the fact or a mart and returns one small aggregate.
Approximate variants use mergeable sketches (HLL for distinct counts, a
quantile summary for the median) so they combine map-side and never hold a
group's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staystar.plans.marts import mart_listing_neighbourhood
from staystar.plans.star import Dimensions, known


def _filtered(df: DataFrame, **equals) -> DataFrame:
    for col, value in equals.items():
        if value is not None:
            df = df.where(F.col(col) == F.lit(value))
    return df


def _month(value: str | dt.date | None):
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def kpi_active_listings(fact: DataFrame, month=None) -> DataFrame:
    """Distinct listings with an active row, optionally within one month."""
    rows = _filtered(fact, fact_month=_month(month)).where("active_flag")
    return rows.select("listing_id").distinct().agg(F.count(F.lit(1)).alias("active_listings"))


def kpi_estimated_revenue(fact: DataFrame, month=None) -> DataFrame:
    """Total revenue over all fact rows, optionally within one month."""
    rows = _filtered(fact, fact_month=_month(month))
    return rows.agg(F.sum("revenue_active").cast("decimal(22,2)").alias("estimated_revenue"))


def active_listings_trend(fact: DataFrame) -> DataFrame:
    """Distinct active listings per month (0 for a month with none), ordered by month."""
    per_listing = fact.groupBy("fact_month", "listing_id").agg(F.bool_or("active_flag").alias("_a"))
    return (per_listing.groupBy("fact_month").agg(F.count_if("_a").cast("bigint").alias("active_listings"))
            .orderBy("fact_month"))


def latest_mart_month(fact: DataFrame, dims: Dimensions) -> dt.date | None:
    """The latest month with a row in the listing neighbourhood mart."""
    return _mart_rows(fact, dims).agg(F.max("month_year")).first()[0]


def month_mart(fact: DataFrame, dims: Dimensions, month=None) -> DataFrame:
    """The listing neighbourhood mart of one month, the latest by default, built from that month's facts alone.

    Its changes against the month before are left out.
    """
    month = _month(month) or latest_mart_month(fact, dims)
    one = fact.where(F.col("fact_month") == F.lit(month).cast("date"))
    return mart_listing_neighbourhood(one, dims).drop("pct_change_active", "pct_change_inactive")


def _mean_by(mart: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    return mart.groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias(out))


def neighbourhood_revenue(mart: DataFrame, neighbourhood=None) -> DataFrame:
    return _mean_by(_filtered(mart, listing_neighbourhood=neighbourhood), ["listing_neighbourhood"],
                    "avg_estimated_revenue_per_active_listing", "avg_revenue_per_active_listing")


def neighbourhood_median_price(mart: DataFrame, neighbourhood=None) -> DataFrame:
    return _mean_by(_filtered(mart, listing_neighbourhood=neighbourhood), ["listing_neighbourhood"],
                    "median_price", "median_price")


def neighbourhood_superhost_rate(mart: DataFrame, neighbourhood=None) -> DataFrame:
    return _mean_by(_filtered(mart, listing_neighbourhood=neighbourhood), ["listing_neighbourhood"],
                    "superhost_rate", "superhost_rate")


def host_lga_revenue(mart: DataFrame, month=None, host_lga=None) -> DataFrame:
    rows = _filtered(mart, month_year=_month(month), host_neighbourhood_lga=host_lga)
    return _mean_by(rows, ["host_neighbourhood_lga"], "estimated_revenue_per_host", "avg_revenue_per_host")


def property_type_performance(mart: DataFrame, month=None, accommodates=None, property_type=None,
                              room_type=None) -> DataFrame:
    rows = _filtered(mart, month_year=_month(month), accommodates=accommodates, property_type=property_type,
                     room_type=room_type)
    return _mean_by(rows, ["property_type", "room_type"], "avg_estimated_revenue_per_active_listing",
                    "avg_revenue_per_active_listing")


def occupancy_by_property(mart: DataFrame, month=None, accommodates=None, property_type=None,
                          room_type=None) -> DataFrame:
    rows = _filtered(mart, month_year=_month(month), accommodates=accommodates, property_type=property_type,
                     room_type=room_type)
    return rows.groupBy("property_type", "room_type", "accommodates").agg(
        F.sum("total_stays").cast("bigint").alias("total_stays"))


def fact_slice(fact: DataFrame, month=None, active: bool | None = None) -> DataFrame:
    """Fact rows equal to each given filter; all rows when none is given."""
    return _filtered(fact, fact_month=_month(month), active_flag=active)


# ---------------------------------------------------------------- approximate tiles

def _mart_rows(fact: DataFrame, dims: Dimensions) -> DataFrame:
    host = dims.host.select("host_dim_id")
    neigh = dims.neighbourhood.select("neighbourhood_dim_id", "listing_neighbourhood")
    rows = known(known(fact, "host_dim_id"), "neighbourhood_dim_id")
    return (rows.join(host, "host_dim_id", "inner").join(neigh, "neighbourhood_dim_id", "inner")
            .withColumnRenamed("fact_month", "month_year"))


def approx_distinct_hosts_by_neighbourhood(fact: DataFrame, dims: Dimensions, lg_k: int = 14) -> DataFrame:
    """HLL estimates of distinct host versions and active listings per neighbourhood and month.

    With ``lg_k`` = 14 the relative standard error is under 1%, and small
    counts are kept as an exact coupon list inside the sketch.
    """
    rows = _mart_rows(fact, dims)
    return rows.groupBy("listing_neighbourhood", "month_year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("host_dim_id", lg_k)).alias("approx_distinct_hosts"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("active_flag"), F.col("listing_id")), lg_k))
        .alias("approx_active_listings"))


def approx_median_price_by_neighbourhood(fact: DataFrame, dims: Dimensions,
                                         accuracy: int = 10000) -> DataFrame:
    """Quantile-summary median of active prices per neighbourhood and month (rank error <= n/accuracy)."""
    rows = _mart_rows(fact, dims)
    return rows.groupBy("listing_neighbourhood", "month_year").agg(
        F.percentile_approx(F.when(F.col("active_flag"), F.col("avg_price")), 0.5, accuracy)
        .cast("decimal(10,2)").alias("approx_median_price"))
