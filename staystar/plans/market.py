"""The rental market seen over the fact: filtered overviews, hosts, prices, forecasts and reconciliation."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staystar.functions import parsing as P
from staystar.functions.measures import median_of_cents, percent, to_cents
from staystar.operators.joins import UNKNOWN_MEMBER, trailing_months
from staystar.plans import silver, star
from staystar.plans.star import Dimensions, known
from staystar.session import new_workspace, publish

MONEY = "decimal(22,2)"


# ---------------------------------------------------------------- filtered overview

def _attributes(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Fact rows with the dimension values that dashboards filter by; unknown versions give NULL."""
    return (fact.join(dims.neighbourhood.select("neighbourhood_dim_id", "listing_neighbourhood"), "neighbourhood_dim_id", "left")
            .join(dims.property.select("property_dim_id", *silver.PROPERTY_ATTRIBUTES), "property_dim_id", "left"))


def _counted_once(rows: DataFrame, key: str, mark: str, filters: list[str]) -> DataFrame:
    """Choose the rows that count for their ``key`` under each filter, so that distinct keys are plain counts.

    Of a key's rows with one filter value, one counts in each month (``<filter>_month``) and
    one over all months (``<filter>_ever``): 2 if ``mark`` is true in any of them, else 1.
    The other rows get 0.  All rows of a key have to be in one partition, where
    they are sorted once per filter.
    """
    for name in filters:
        group = [key] if name == "none" else [key, name]
        order = F.col(mark).desc_nulls_last()
        for turn, own, by in (("month", [*group, "fact_month"], [order]), ("ever", group, [F.col("fact_month"), order])):
            first = F.row_number().over(Window.partitionBy(*own).orderBy(*by)) == 1
            marked = F.coalesce(F.bool_or(mark).over(Window.partitionBy(*own)), F.lit(False))
            rows = rows.withColumn(f"{name}_{turn}", F.when(first, F.when(marked, 2).otherwise(1)).otherwise(0).cast("tinyint"))
    return rows


def _hosts(listings: DataFrame, dims: Dimensions, filters: list[str]) -> DataFrame:
    """Host versions by month and filter values.

    Repeated rows are dropped before hosts are gathered, so one with a large share of
    all listings makes no large task.
    """
    hosts = listings.where(F.col("host_dim_id") != UNKNOWN_MEMBER).select("host_dim_id", "fact_month", *filters[1:]).distinct()
    superhosts = dims.host.select("host_dim_id", F.col("host_is_superhost").alias("superhost"))
    known_hosts = hosts.repartition("host_dim_id").join(superhosts, "host_dim_id", "left")
    return _counted_once(known_hosts, "host_dim_id", "superhost", filters).drop("host_dim_id", "superhost")


def _figures(listings: DataFrame, hosts: DataFrame, name: str) -> DataFrame:
    """The KPIs of one filter's values, per month and over all months."""
    value = (F.lit(None) if name == "none" else F.col(name)).cast("string").alias("filter_value")
    own = F.lit(True) if name == "host_neighbourhood_lga" else ~F.col("other_name")  # a row counts in sums once
    parts = []
    for month, turn in ((F.col("fact_month"), F.col(f"{name}_month")), (F.lit(None).cast("date"), F.col(f"{name}_ever"))):
        group = [value, month.alias("month_year")]
        market = listings.groupBy(*group).agg(
            F.count_if(turn == 2).alias("active_listings"), F.sum(F.when(own, F.col("revenue"))).cast(MONEY).alias("estimated_revenue"),
            median_of_cents(F.when(F.col("active") & own, F.col("cents")), F.col("n")).alias("median_price"))
        rate = hosts.groupBy(*group).agg(percent(F.count_if(turn == 2), F.count_if(turn > 0)).alias("superhost_rate"))
        m, r = market.alias("m"), rate.alias("r")
        parts.append(m.join(r, F.col("m.filter_value").eqNullSafe(F.col("r.filter_value"))
                            & F.col("m.month_year").eqNullSafe(F.col("r.month_year")), "left").select("m.*", "superhost_rate"))
    return parts[0].unionByName(parts[1]).select(F.lit(name).alias("filter_name"), "*")


def market_overview_by_filter(fact: DataFrame, dims: Dimensions, month: dt.date | None = None,
                              listing_neighbourhood: str | None = None, host_neighbourhood_lga: str | None = None,
                              property_type: str | None = None, room_type: str | None = None,
                              accommodates: int | None = None) -> DataFrame:
    """Market KPIs per month and over all months, under every value of each dashboard filter.

    The arguments narrow the fact first and combine in any way.  Listings and hosts are
    gathered once each, which shows the rows that count under every filter; the figures
    are sums over the written rows.  An LGA version with several names counts under each
    of them: its rows are repeated with ``other_name`` set, which only this filter adds up.
    """
    names = dims.lga.select(F.col("lga_dim_id").alias("host_lga_dim_id"), F.col("lga_name").alias("host_neighbourhood_lga")).distinct()
    by_version = Window.partitionBy("host_lga_dim_id").orderBy("host_neighbourhood_lga")
    names = names.withColumn("other_name", F.row_number().over(by_version) > 1)
    rows = _attributes(fact, dims)
    for column, wanted in (("fact_month", month), ("listing_neighbourhood", listing_neighbourhood), ("property_type", property_type),
                           ("room_type", room_type), ("accommodates", accommodates)):
        if wanted is not None:
            rows = rows.where(F.col(column) == F.lit(wanted))
    if host_neighbourhood_lga is not None:
        rows = rows.join(names.where(F.col("host_neighbourhood_lga") == host_neighbourhood_lga), "host_lga_dim_id", "left_semi")
    folder = new_workspace(fact.sparkSession, "market")
    filters = ["none", "listing_neighbourhood", *silver.PROPERTY_ATTRIBUTES, "host_neighbourhood_lga"]
    named = rows.join(names, "host_lga_dim_id", "left").withColumn("other_name", F.coalesce("other_name", F.lit(False)))
    combined = named.repartition("listing_id").groupBy("listing_id", "fact_month", "host_dim_id", "other_name", *filters[1:]).agg(
        F.bool_or("active_flag").alias("active"), F.max(to_cents("avg_price")).alias("cents"),
        F.count("*").alias("n"), F.sum("revenue_active").alias("revenue"))
    listings = publish(_counted_once(combined, "listing_id", "active", filters).drop("listing_id"), f"{folder}/listings")
    hosts = publish(_hosts(listings, dims, filters), f"{folder}/hosts")
    parts = [_figures(listings, hosts, name) for name in filters]
    return reduce(DataFrame.unionByName, parts).select(
        "filter_name", "filter_value", "month_year", "active_listings", "estimated_revenue", "median_price", "superhost_rate")


# ---------------------------------------------------------------- forecast

WEIGHTS = (1.0, 0.85, 0.7, 0.5, 0.3)  # of the newest month in the smoothed level; 1 repeats the last month


def _levels(series: Column, weight: float) -> Column:
    """The smoothed level after each month of an array; each is the forecast of the month that follows."""
    return F.aggregate(series, F.array().cast("array<double>"), lambda done, y: F.concat(done, F.array(
        F.when(F.size(done) == 0, y).otherwise(weight * y + (1 - weight) * F.element_at(done, -1)))))


def _forecast(stays: DataFrame, out: str) -> DataFrame:
    """(lga_code, out): next month's stays from ``series``, with the weight that did best on the months before.

    Weights are compared by their total error over all LGAs and past months, so a
    small LGA isn't fitted to its own noise.
    """
    levels = stays.select("lga_code", "series", *[_levels(F.col("series"), w).alias(f"l{i}") for i, w in enumerate(WEIGHTS)])
    missed = [F.aggregate(F.zip_with(F.slice("series", 2, F.greatest(F.size("series") - 1, F.lit(0))), f"l{i}", lambda y, f: F.coalesce(
        F.abs(y - f), F.lit(0.0))), F.lit(0.0), lambda a, b: a + b) for i in range(len(WEIGHTS))]
    errors = levels.agg(*[F.round(F.sum(e), 3).alias(f"e{i}") for i, e in enumerate(missed)]).first()
    best = min(range(len(WEIGHTS)), key=lambda i: (errors[i] or 0.0, i))
    return levels.select("lga_code", F.greatest(F.coalesce(F.try_element_at(f"l{best}", F.lit(-1)), F.lit(0.0)), F.lit(0.0)).alias(out))


def lga_stays_forecast(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Stays expected per listing LGA in the month after the fact's latest, and a backtest on the latest month.

    An exponentially smoothed level over a calendar without gaps; months without rows
    count as 0 stays.  The backtest sees earlier months only, in its choice of weight too.
    """
    codes = dims.lga.select(F.col("lga_dim_id").alias("listing_lga_dim_id"), "lga_code").distinct()
    monthly = (known(fact, "listing_lga_dim_id").groupBy("listing_lga_dim_id", "fact_month")
               .agg(F.sum("total_stays_active").cast("double").alias("stays")).join(codes, "listing_lga_dim_id"))
    monthly = publish(monthly, f"{new_workspace(fact.sparkSession, 'forecast')}/monthly")  # a row per LGA and month
    first, latest = fact.agg(F.min("fact_month"), F.max("fact_month")).first()
    calendar = F.sequence(F.lit(first), F.lit(latest), F.expr("interval 1 month")) if latest else F.array().cast("array<date>")
    held = monthly.groupBy("lga_code").agg(F.map_from_entries(F.collect_list(F.struct("fact_month", "stays"))).alias("held"))
    series = held.select("lga_code", F.transform(calendar, lambda m: F.coalesce(F.try_element_at("held", m), F.lit(0.0))).alias("series"))
    earlier = series.select("lga_code", F.slice("series", 1, F.greatest(F.size("series") - 1, F.lit(0))).alias("series"))
    return (_forecast(series, "predicted_stays").join(_forecast(earlier, "backtest_stays"), "lga_code")
            .join(series.select("lga_code", F.element_at("series", -1).cast("bigint").alias("latest_stays")), "lga_code")
            .select("lga_code", F.add_months(F.lit(latest).cast("date"), 1).alias("forecast_month"), "predicted_stays",
                    "latest_stays", "backtest_stays"))


# ---------------------------------------------------------------- reconciliation

def revenue_reconciliation(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Per month, revenue of the clean listings against the fact's, and what each mart leaves out.

    A row without a month holds clean listings whose scrape date can't be read.
    """
    def without(*keys: str) -> Column:
        unknown = reduce(Column.__or__, [F.col(k) == UNKNOWN_MEMBER for k in keys])
        return F.sum(F.when(unknown, F.col("revenue_active")).otherwise(0)).cast(MONEY)

    rolled = star.listing_monthly_rollup(clean).groupBy("fact_month").agg(F.sum("revenue_active").cast(MONEY).alias("clean_revenue"))
    held = fact.groupBy("fact_month").agg(
        F.sum("revenue_active").cast(MONEY).alias("fact_revenue"),
        without("neighbourhood_dim_id", "host_dim_id").alias("dropped_by_neighbourhood_mart"),
        without("property_dim_id", "host_dim_id").alias("dropped_by_property_mart"),
        without("host_lga_dim_id").alias("dropped_by_host_mart"))
    undated = (clean.where("updated_at is null").agg(F.count("*").alias("n"), F.sum(star.row_revenue()).cast(MONEY).alias("clean_revenue"))
               .where("n > 0").select(F.lit(None).cast("date").alias("fact_month"), "clean_revenue"))
    rows = rolled.join(held, "fact_month", "left").unionByName(undated, allowMissingColumns=True)
    filled = {c: F.coalesce(c, F.lit(0).cast(MONEY)).alias(c) for c in rows.columns if c != "fact_month"}
    repeated = F.when(F.col("fact_month").isNull(), F.lit(0)).otherwise(F.col("fact_revenue") - F.col("clean_revenue"))
    return rows.select("fact_month", *filled.values()).select(
        "fact_month", "clean_revenue", "fact_revenue", repeated.cast(MONEY).alias("repeated_revenue"),
        "dropped_by_neighbourhood_mart", "dropped_by_property_mart", "dropped_by_host_mart")


# ---------------------------------------------------------------- hosts

def host_churn(clean: DataFrame) -> DataFrame:
    """Per month but the latest, how many hosts appear for the last time and the revenue they leave behind.

    A host that skips months and returns hasn't left.
    """
    months = silver.host_rows(clean).groupBy("host_id", F.trunc("updated_at", "month").alias("month")).agg(
        F.sum(star.row_revenue()).alias("revenue"))
    every = months.withColumn("left", F.col("month") == F.max("month").over(Window.partitionBy("host_id")))
    counted = every.groupBy("month").agg(
        F.count("*").alias("hosts"), F.count_if("left").alias("hosts_left"),
        F.sum(F.when(F.col("left"), F.col("revenue")).otherwise(0)).cast(MONEY).alias("revenue_left"))
    latest = F.max("month").over(Window.partitionBy())  # a row per month
    return counted.withColumn("latest", latest).where("month < latest").select(
        "month", "hosts", "hosts_left", percent("hosts_left", "hosts").alias("churn_rate"), "revenue_left")


def _active_once(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Active fact rows with a known listing LGA, each listing-month once per LGA code."""
    codes = dims.lga.select(F.col("lga_dim_id").alias("listing_lga_dim_id"), "lga_code").distinct()
    return (known(fact, "listing_lga_dim_id").where("active_flag").join(codes, "listing_lga_dim_id")
            .select("lga_code", "listing_id", "fact_month", "revenue_active").distinct())


def host_market_share_by_lga(fact: DataFrame, dims: Dimensions, rollup: DataFrame, months: int = 12) -> DataFrame:
    """Per LGA, the largest host's share of the trailing revenue and how few hosts earn half of it."""
    owners = rollup.where("host_id is not null").select("listing_id", "fact_month", "host_id")
    per_host = (_active_once(trailing_months(fact, n=months), dims).join(owners, ["listing_id", "fact_month"])
                .groupBy("lga_code", "host_id").agg(F.sum("revenue_active").alias("earned")))
    down = Window.partitionBy("lga_code").orderBy(F.col("earned").desc(), "host_id")
    ranked = (per_host.withColumn("place", F.row_number().over(down)).withColumn("upto", F.sum("earned").over(
        down.rowsBetween(Window.unboundedPreceding, 0))).withColumn("total", F.sum("earned").over(Window.partitionBy("lga_code"))))
    earning = F.col("revenue") > 0
    return (ranked.groupBy("lga_code").agg(
        F.count("*").alias("hosts"), F.first("total").cast(MONEY).alias("revenue"),
        F.min_by("host_id", "place").alias("largest_host_id"), F.max("earned").cast(MONEY).alias("largest"),
        F.min(F.when(2 * F.col("upto") >= F.col("total"), F.col("place"))).cast("bigint").alias("half"))
        .select("lga_code", "hosts", "revenue", "largest_host_id",
                F.when(earning, F.round(F.try_divide(100 * F.col("largest"), F.col("revenue")), 2)).cast(MONEY).alias("largest_host_share"),
                F.when(earning, F.col("half")).alias("hosts_for_half")))


# ---------------------------------------------------------------- supply and prices

def supply_vs_census(fact: DataFrame, dims: Dimensions, g01: DataFrame, g02: DataFrame, months: int = 12) -> DataFrame:
    """Per LGA, listings per resident and what a listed month brings in against the local rent; LGAs without listings too."""
    window = _active_once(trailing_months(fact, n=months), dims)
    latest = fact.agg(F.max("fact_month")).first()[0]
    supply = window.groupBy("lga_code").agg(
        F.count_if(F.col("fact_month") == F.lit(latest)).alias("active_listings"),
        (F.sum("revenue_active").cast("double") / F.count("revenue_active")).alias("revenue_per_listing_month"))
    people = g01.select(P.digits_code("lga_code_2016").alias("code"), F.col("tot_p_p").cast("bigint").alias("population"))
    rents = g02.select(P.digits_code("lga_code_2016").alias("code"),
                       (F.col("median_rent_weekly").cast("double") * 52 / 12).alias("monthly_rent"))
    return (dims.lga.groupBy("lga_code").agg(F.min("lga_name").alias("lga_name")).withColumn("code", P.digits_code("lga_code"))
            .join(supply, "lga_code", "left").join(people, "code", "left").join(rents, "code", "left")
            .withColumn("active_listings", F.coalesce("active_listings", F.lit(0)))
            .select("lga_code", "lga_name", "population", "active_listings",
                    F.try_divide(1000.0 * F.col("active_listings"), F.col("population")).alias("listings_per_1000"),
                    "revenue_per_listing_month", "monthly_rent",
                    F.try_divide("revenue_per_listing_month", "monthly_rent").alias("rent_multiple")))


def like_for_like_price_index(rollup: DataFrame, located: DataFrame) -> DataFrame:
    """Per LGA and for the whole market (no code), prices chained over listings that both months have.

    A listing's price is compared with the nearest earlier month that has rows under
    the same code, so listings that only join or leave never move the index.
    """
    priced = rollup.where(F.col("active_flag") & (F.col("avg_price") > 0)).select("listing_id", "fact_month", "avg_price")
    codes = located.where("listing_lga_code is not null").select("listing_id", "fact_month", F.col("listing_lga_code").alias("lga_code")).distinct()
    rows = priced.join(codes, ["listing_id", "fact_month"]).unionByName(priced.withColumn("lga_code", F.lit(None).cast("string")))
    by_code = Window.partitionBy("lga_code").orderBy("fact_month")
    calendar = rows.select("lga_code", "fact_month").distinct().withColumn("earlier", F.lag("fact_month").over(by_code))
    own = Window.partitionBy("lga_code", "listing_id").orderBy("fact_month")  # a listing's few months
    pairs = rows.withColumn("last", F.lag("fact_month").over(own)).withColumn(
        "step", F.ln(F.col("avg_price").cast("double") / F.lag("avg_price").over(own).cast("double")))
    moved = pairs.groupBy("lga_code", "fact_month", "last").agg(F.count("step").alias("matched"), F.avg("step").alias("step"))
    c, m = calendar.alias("c"), moved.where("last is not null").alias("m")
    joined = c.join(m, F.col("c.lga_code").eqNullSafe(F.col("m.lga_code")) & (F.col("c.fact_month") == F.col("m.fact_month"))
                    & (F.col("c.earlier") == F.col("m.last")), "left").select("c.lga_code", "c.fact_month", "matched", "step")
    return joined.select("lga_code", "fact_month", F.coalesce("matched", F.lit(0)).alias("matched_listings"), F.exp("step").alias("price_ratio"),
                         (100 * F.exp(F.sum(F.coalesce("step", F.lit(0.0))).over(by_code))).alias("price_index"))


# ---------------------------------------------------------------- loads

def load_run_summary(listings: DataFrame) -> DataFrame:
    """One row per file load: its size and the change against the month before, unreadable and late lines, freshness."""
    from staystar.sources.raw import file_period

    day, own = P.parse_mixed_date("scraped_date"), P.parse_id("listing_id")
    lines = listings.select("source_file", "landed_at", file_period().alias("period"), own.alias("listing_id"), day.alias("day"))
    per_listing = lines.groupBy("source_file", "landed_at", "period", "listing_id").agg(
        F.count("*").alias("n"), F.count("day").alias("dated"), F.count_if(F.col("day") < F.col("period")).alias("late"), F.max("day").alias("day"))
    loads = per_listing.groupBy("source_file", "landed_at", "period").agg(
        F.sum("n").alias("lines"), F.count("listing_id").alias("listings"),
        (F.sum("n") - F.sum(F.when(F.col("listing_id").isNotNull(), F.col("dated")).otherwise(0))).alias("unreadable_lines"),
        F.when(F.col("period").isNotNull(), F.sum("late")).alias("late_lines"), F.max("day").alias("day"))
    # A row per load from here on.
    again = F.col("landed_at") < F.max("landed_at").over(Window.partitionBy("source_file"))
    status = F.when(F.col("period").isNull(), "misnamed").when(again, "replaced").otherwise("current")
    marked = loads.withColumn("status", status)
    current = marked.where("status = 'current'").select("period", F.col("lines").alias("now")).withColumn(
        "previous", F.lag("now").over(Window.orderBy("period")))
    seen = marked.join(current.select("period", "previous"), "period", "left")
    change = F.round(F.try_divide(100 * (F.col("lines") - F.col("previous")).cast("decimal(18,0)"), F.col("previous").cast("decimal(18,0)")), 2)
    return seen.select("source_file", "landed_at", "period", "status", "lines", "listings", "unreadable_lines", "late_lines",
                       change.cast("decimal(12,2)").alias("line_change_pct"), F.date_diff(F.col("landed_at").cast("date"), "day").alias("days_to_land"))


def sudden_changes(summary: DataFrame, most_pct: float = 50.0) -> list[str]:
    """The files of current loads whose line count changed by more than ``most_pct`` percent."""
    rows = summary.where((F.col("status") == "current") & (F.abs("line_change_pct") > most_pct)).orderBy("period").collect()
    return [f"{r.source_file}: {r.lines} lines, {r.line_change_pct:+}% against the month before" for r in rows]
