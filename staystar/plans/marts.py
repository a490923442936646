"""KPI marts over the monthly fact.

The two KPI marts need four exact distinct counts and an exact median per
group.  Written naively that becomes an ``Expand`` that copies every fact
row once per distinct expression.  Instead the fact is first combined per
(group, month, listing) - a listing-month carries one set of measures and
one host version, so repeated fact rows collapse map-side into one row with
a multiplicity - and the group figures are computed from those rows:
listing counts as plain counts, host counts from a second small combine per
host, and the median as a weighted exact percentile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staystar.functions.measures import exact_mean, median_of_cents, pct_change, per_unit, percent, to_cents
from staystar.plans.star import Dimensions, known

KPI_COLUMNS = [
    "active_listings_rate", "min_price", "max_price", "median_price", "avg_price",
    "distinct_hosts", "superhost_rate", "avg_review_scores_rating", "pct_change_active",
    "pct_change_inactive", "total_stays", "avg_estimated_revenue_per_active_listing",
]


def _listing_level(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fact rows combined per (keys, month_year, listing): multiplicity and sums."""
    return (rows.groupBy(*keys, "month_year", "listing_id", "host_dim_id", "host_is_superhost",
                         "active_flag", "avg_price", "avg_review_rating")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.sum("total_stays_active").alias("_stays"),
                 F.sum("revenue_active").alias("_revenue")))


def kpi_mart(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The KPI set per (keys, month_year) from fact rows joined to their dimensions.

    ``rows`` needs the group ``keys``, ``month_year``, ``listing_id``,
    ``host_dim_id``, ``host_is_superhost`` and the fact measures.  NULL key
    values form their own group.
    """
    level = _listing_level(rows, keys)
    g = [*keys, "month_year"]
    act = F.col("active_flag")
    rated = F.when(act & F.col("avg_review_rating").isNotNull(), F.col("_n"))
    priced = F.when(act & F.col("avg_price").isNotNull(), F.col("_n"))
    listings = level.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(act).alias("_active"),
        F.min(F.when(act, F.col("avg_price"))).alias("min_price"),
        F.max(F.when(act, F.col("avg_price"))).alias("max_price"),
        median_of_cents(F.when(act, to_cents("avg_price")), F.col("_n")).alias("median_price"),
        F.sum(F.when(act, F.col("avg_price") * F.col("_n"))).alias("_price_sum"),
        F.sum(priced).alias("_price_n"),
        F.sum(F.when(act, F.col("avg_review_rating") * F.col("_n"))).alias("_rating_sum"),
        F.sum(rated).alias("_rating_n"),
        F.sum(F.when(act, F.col("_stays"))).alias("total_stays"),
        F.sum(F.when(act, F.col("_revenue"))).alias("_revenue"),
    )
    hosts = (level.groupBy(*g, "host_dim_id").agg(F.bool_or("host_is_superhost").alias("_super"))
             .groupBy(*g).agg(F.count(F.lit(1)).alias("distinct_hosts"),
                              F.count_if("_super").alias("_superhosts")))
    # Both sides hold one row per group: a small equi-join on the group key.
    m = listings.join(hosts, [listings[k].eqNullSafe(hosts[k]) for k in g], "inner").select(
        *[listings[k] for k in g], *[c for c in listings.columns if c not in g],
        "distinct_hosts", "_superhosts")
    by_group = Window.partitionBy(*keys).orderBy("month_year")
    inactive = F.col("_total") - F.col("_active")
    return m.select(
        *g,
        percent("_active", "_total").alias("active_listings_rate"),
        "min_price", "max_price", "median_price",
        exact_mean("_price_sum", "_price_n", "decimal(10,2)").alias("avg_price"),
        "distinct_hosts",
        percent("_superhosts", "distinct_hosts").alias("superhost_rate"),
        exact_mean("_rating_sum", "_rating_n", "decimal(5,2)").alias("avg_review_scores_rating"),
        pct_change(F.col("_active"), F.lag("_active").over(by_group)).alias("pct_change_active"),
        pct_change(inactive, F.lag(inactive).over(by_group)).alias("pct_change_inactive"),
        F.col("total_stays").cast("bigint").alias("total_stays"),
        per_unit(F.col("_revenue").cast("decimal(14,2)"), "_active", "decimal(14,2)",
                 default_when_empty=F.lit(0)).alias("avg_estimated_revenue_per_active_listing"),
    )


def _with_versions(fact: DataFrame, dims: Dimensions, dim: DataFrame, dim_key: str) -> DataFrame:
    """Fact rows with known host and ``dim_key`` versions, joined to both.

    The unknown member '-1' never matches a dimension row, so it is dropped
    before the shuffle rather than sent, as one hot key, to a single task.
    Hosts, the largest dimension, are joined last.
    """
    host = dims.host.select("host_dim_id", "host_is_superhost")
    return (known(known(fact, "host_dim_id"), dim_key).join(dim, dim_key, "inner").join(host, "host_dim_id", "inner")
            .withColumnRenamed("fact_month", "month_year"))


def neighbourhood_rows(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """The fact rows behind the neighbourhood mart; inner joins to both dimensions drop '-1' keys."""
    neigh = dims.neighbourhood.select("neighbourhood_dim_id", "listing_neighbourhood")
    return _with_versions(fact, dims, neigh, "neighbourhood_dim_id")


def mart_listing_neighbourhood(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Monthly KPIs per listing neighbourhood (the dimension's spelling)."""
    return kpi_mart(neighbourhood_rows(fact, dims), ["listing_neighbourhood"]).select(
        "listing_neighbourhood", "month_year", *KPI_COLUMNS)


def property_type_rows(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """The fact rows behind the property mart."""
    prop = dims.property.select("property_dim_id", "property_type", "room_type", "accommodates")
    return _with_versions(fact, dims, prop, "property_dim_id")


def mart_property_type(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Monthly KPIs per property configuration of the property version."""
    keys = ["property_type", "room_type", "accommodates"]
    return kpi_mart(property_type_rows(fact, dims), keys).select(*keys, "month_year", *KPI_COLUMNS)


def host_lga_rows(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """The fact rows behind the host mart, with the name of the host's LGA."""
    lga = dims.lga.select("lga_dim_id", "lga_name")
    return (known(fact, "host_lga_dim_id")
            .join(lga, fact["host_lga_dim_id"] == lga["lga_dim_id"], "inner")
            .select(F.col("lga_name").alias("host_neighbourhood_lga"),
                    F.col("fact_month").alias("month_year"), "host_dim_id", "revenue_active"))


def mart_host_neighbourhood(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Monthly hosts and estimated revenue per host LGA name.

    Inactive listings' hosts count, and the unknown host '-1' counts as one
    host.  Hosts are combined per (LGA, month, host) map-side first.
    """
    per_host = host_lga_rows(fact, dims).groupBy("host_neighbourhood_lga", "month_year", "host_dim_id").agg(
        F.sum("revenue_active").alias("_revenue"))
    out = per_host.groupBy("host_neighbourhood_lga", "month_year").agg(
        F.count(F.lit(1)).alias("distinct_hosts"),
        F.sum("_revenue").cast("decimal(14,2)").alias("estimated_revenue"))
    return out.select(
        "host_neighbourhood_lga", "month_year", "distinct_hosts", "estimated_revenue",
        per_unit("estimated_revenue", "distinct_hosts", "decimal(14,2)",
                 default_when_empty=F.lit(0)).alias("estimated_revenue_per_host"))
