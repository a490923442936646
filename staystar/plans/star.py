"""Gold star: dimension tables, the listing-month roll-up and the monthly fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staystar.functions import parsing as P
from staystar.functions.measures import decimal_mean
from staystar.operators.joins import UNKNOWN_MEMBER, point_in_time_join
from staystar.operators.scd2 import scd2_history, with_version_id
from staystar.plans import silver

FACT_COLUMNS = [
    "listing_id", "fact_month", "neighbourhood_dim_id", "property_dim_id", "host_dim_id",
    "listing_lga_dim_id", "host_lga_dim_id", "active_flag", "avg_price", "avg_review_rating",
    "total_stays_active", "revenue_active",
]


# ---------------------------------------------------------------- dimensions

def host_history(ranked: DataFrame) -> DataFrame:
    rows = silver.host_rows(ranked.where("winner_at_load"))
    return scd2_history(rows, "host_id", silver.HOST_ATTRIBUTES)


def property_history(ranked: DataFrame) -> DataFrame:
    rows = silver.property_rows(ranked.where("winner_at_load"))
    return scd2_history(rows, "property_nk", silver.PROPERTY_ATTRIBUTES)


def neighbourhood_history(ranked: DataFrame) -> DataFrame:
    rows = silver.neighbourhood_rows(ranked.where("winner_at_load"))
    return scd2_history(rows, "neigh_nk", ["listing_neighbourhood"])


def dim_host(history: DataFrame) -> DataFrame:
    return with_version_id(history, "host_id", "host_dim_id")


def dim_property(history: DataFrame) -> DataFrame:
    return with_version_id(history, "property_nk", "property_dim_id")


def dim_neighbourhood(history: DataFrame) -> DataFrame:
    return with_version_id(history, "neigh_nk", "neighbourhood_dim_id")


def dim_lga(current_lgas: DataFrame) -> DataFrame:
    """One open version per bridge (code, name), starting at the fixed 1900 time.

    The fixed timestamp means a renamed LGA never gets a second version.
    """
    history = current_lgas.select(
        "lga_code", "lga_name", F.col("updated_at").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return with_version_id(history, "lga_code", "lga_dim_id")


@dataclass(frozen=True)
class Dimensions:
    host: DataFrame
    property: DataFrame
    neighbourhood: DataFrame
    lga: DataFrame


def build_dimensions(ranked: DataFrame, bridge: DataFrame) -> Dimensions:
    return Dimensions(
        host=dim_host(host_history(ranked)),
        property=dim_property(property_history(ranked)),
        neighbourhood=dim_neighbourhood(neighbourhood_history(ranked)),
        lga=dim_lga(silver.current_lgas(bridge)),
    )


# ---------------------------------------------------------------- roll-up

def row_stays():
    """Nights booked in an observation's next 30 days; 0 when it isn't available."""
    return F.when(F.col("has_availability"), F.lit(30) - F.coalesce(F.col("availability_30"), F.lit(0))).otherwise(0)


def row_revenue():
    """An observation's nights booked times its price; a missing price counts as 0."""
    return row_stays().cast("decimal(10,0)") * F.coalesce(F.col("price"), F.lit(0).cast("decimal(10,2)"))


def listing_monthly_rollup(clean: DataFrame) -> DataFrame:
    """One row per (listing_id, fact_month) with activity, price, rating, stays and revenue.

    Stays count only available rows: 30 - coalesce(availability_30, 0), so
    a missing availability counts as fully booked and a value above 30 gives
    negative stays; revenue is stays times coalesce(price, 0).  Descriptive
    columns are independent maxima.  A single aggregation with map-side
    combine; means are exact decimal sums over counts.
    """
    avail = F.col("has_availability")
    return (clean.where(F.col("updated_at").isNotNull())
            .groupBy("listing_id", F.trunc(F.col("updated_at").cast("date"), "month").alias("fact_month"))
            .agg(F.min("updated_at").alias("min_fact_ts"),
                 F.bool_or(avail).alias("active_flag"),
                 decimal_mean("price", 2, "decimal(10,2)").alias("avg_price"),
                 decimal_mean("review_scores_rating", 2, "decimal(5,2)").alias("avg_review_rating"),
                 F.sum(row_stays().cast("bigint")).alias("total_stays_active"),
                 F.sum(row_revenue()).cast("decimal(12,2)").alias("revenue_active"),
                 F.max("host_id").alias("host_id"),
                 F.max("property_type").alias("property_type"),
                 F.max("room_type").alias("room_type"),
                 F.max("accommodates").alias("accommodates"),
                 F.max("listing_neighbourhood").alias("listing_neighbourhood"),
                 F.max("host_neighbourhood").alias("host_neighbourhood")))


# ---------------------------------------------------------------- LGA resolution

def lga_lookups(bridge: DataFrame, current_lgas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct normalised LGA names and suburb names with their codes (fixed-size lists)."""
    names = current_lgas.select(P.normalize_name("lga_name").alias("_norm"),
                                F.col("lga_code").alias("_name_code")).distinct()
    suburbs = bridge.select(P.normalize_name("suburb_name").alias("_norm"),
                            F.col("lga_code").alias("_suburb_code")).distinct()
    return names, suburbs


def resolve_lga(df: DataFrame, name_col: str, names: DataFrame, suburbs: DataFrame,
                out: str) -> DataFrame:
    """Resolve a place name to an LGA code: the LGA-name match, else a suburb match.

    Both lookups are left joins, so a suburb listed under several LGAs
    repeats the row even when the LGA name matched.  The lookups come from
    the geography lists, which adaptive execution broadcasts by their measured size.
    """
    keyed = df.withColumn("_norm", P.normalize_name(name_col))
    joined = keyed.join(names, "_norm", "left").join(suburbs, "_norm", "left")
    return (joined.withColumn(out, F.coalesce("_name_code", "_suburb_code"))
            .drop("_norm", "_name_code", "_suburb_code"))


def resolve_listing_lgas(rollup: DataFrame, bridge: DataFrame, current_lgas: DataFrame) -> DataFrame:
    names, suburbs = lga_lookups(bridge, current_lgas)
    r = resolve_lga(rollup, "listing_neighbourhood", names, suburbs, "listing_lga_code")
    return resolve_lga(r, "host_neighbourhood", names, suburbs, "host_lga_code")


# ---------------------------------------------------------------- fact

def fact_listing_monthly(clean: DataFrame, bridge: DataFrame, dims: Dimensions) -> DataFrame:
    """The monthly listing fact with five dimension keys valid at the month's first scrape.

    Roll-up first (aggregate before joining), then the two LGA resolutions
    against the geography lists, then five as-of lookups.  The neighbourhood
    and property lookups compare the raw rolled-up attributes, so a
    differently cased name or a NULL attribute misses and gives '-1'.
    """
    rolled = listing_monthly_rollup(clean)
    located = resolve_listing_lgas(rolled, bridge, silver.current_lgas(bridge))
    f = point_in_time_join(located, dims.neighbourhood,
                           [("listing_neighbourhood", "listing_neighbourhood")],
                           "min_fact_ts", "neighbourhood_dim_id")
    f = point_in_time_join(f, dims.property,
                           [(c, c) for c in silver.PROPERTY_ATTRIBUTES],
                           "min_fact_ts", "property_dim_id")
    f = point_in_time_join(f, dims.host, [("host_id", "host_id")], "min_fact_ts", "host_dim_id")
    # A code with several names has one version id; each name would repeat the listing's row.
    lga = dims.lga.select("lga_code", "lga_dim_id", "valid_from", "valid_to").distinct()
    f = point_in_time_join(f, lga, [("listing_lga_code", "lga_code")], "min_fact_ts",
                           "lga_dim_id", out="listing_lga_dim_id")
    f = point_in_time_join(f, lga, [("host_lga_code", "lga_code")], "min_fact_ts",
                           "lga_dim_id", out="host_lga_dim_id")
    return f.select(*FACT_COLUMNS)


def fact_grain_check(fact: DataFrame) -> DataFrame:
    """Listing-months with more than one fact row, and how many LGA ids caused it."""
    return (fact.groupBy("listing_id", "fact_month")
            .agg(F.count(F.lit(1)).alias("fact_rows"),
                 # a listing-month has a few rows, so its ids fit a set
                 F.size(F.collect_set("listing_lga_dim_id")).cast("bigint").alias("listing_lga_ids"),
                 F.size(F.collect_set("host_lga_dim_id")).cast("bigint").alias("host_lga_ids"))
            .where(F.col("fact_rows") > 1))


def known(df: DataFrame, col: str) -> DataFrame:
    """Rows whose dimension key is not the unknown member."""
    return df.where(F.col(col) != F.lit(UNKNOWN_MEMBER))
