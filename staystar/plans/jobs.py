"""Runnable jobs: each takes a Spark session and the folder holding the raw tables.

The raw folder holds ``listing_extracts``, ``lga_codes``, ``lga_suburbs``,
``census_g01`` and ``census_g02`` as ``<name>.parquet``.  Every job returns
a DataFrame; jobs that publish a table write it under the session's shared
folder and return the written copy.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from staystar.plans import analyses, dashboards, history, market, silver, star, warehouse
from staystar.plans.pipeline import WarehouseModel
from staystar.session import new_workspace, publish
from staystar.sources.raw import read_sources, scan_monthly_extracts

log = logging.getLogger("staystar")


def model(spark: SparkSession, root: str) -> WarehouseModel:
    """The warehouse model over ``root``, writing shared intermediates to a fresh workspace."""
    return WarehouseModel(read_sources(spark, root), workspace=new_workspace(spark, "model"))


# ---------------------------------------------------------------- silver

def scan_monthly_extracts_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines of properly named monthly files, tagged with period and load order."""
    return scan_monthly_extracts(read_sources(spark, root).listings)


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """Typed, deduplicated observations; published as the clean listings table."""
    m = model(spark, root)
    typed = silver.typed_lines(m.lines)
    return publish(silver.clean_listings(typed), f"{new_workspace(spark, 'clean_listings')}/clean_listings")


def dedupe_observations(spark: SparkSession, root: str) -> DataFrame:
    """How raw lines collapse per (listing, scrape date): line count, distinct scrape ids, the winner."""
    return silver.dedupe_observations(model(spark, root).typed)


def suburb_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Suburbs mapped to LGA codes on normalised LGA names; published as the bridge table."""
    m = model(spark, root)
    return publish(m.bridge, f"{new_workspace(spark, 'suburb_bridge')}/suburb_bridge")


def census_population(spark: SparkSession, root: str) -> DataFrame:
    """Population columns of census G01 under warehouse names, values as text."""
    return model(spark, root).census_population


def census_medians(spark: SparkSession, root: str) -> DataFrame:
    """Median columns of census G02 under warehouse names, values as text."""
    return model(spark, root).census_medians


def lga_age_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of each census area's persons in four age groups, with median age and household size."""
    s = read_sources(spark, root)
    return silver.lga_age_profile(s.census_g01, s.census_g02)


def current_hosts(spark: SparkSession, root: str) -> DataFrame:
    """The latest clean observation of every host."""
    return silver.current_hosts(model(spark, root).clean)


def current_properties(spark: SparkSession, root: str) -> DataFrame:
    """The latest attributes of every property configuration key."""
    return silver.current_properties(model(spark, root).clean)


def current_neighbourhoods(spark: SparkSession, root: str) -> DataFrame:
    """The latest spelling of every neighbourhood key."""
    return silver.current_neighbourhoods(model(spark, root).clean)


def current_lgas(spark: SparkSession, root: str) -> DataFrame:
    """Distinct LGA codes and names of the bridge, stamped with the fixed 1900 time."""
    return model(spark, root).current_lgas


# ---------------------------------------------------------------- history

def dim_host(spark: SparkSession, root: str) -> DataFrame:
    """All host versions; published as the host history table."""
    return model(spark, root).dims.host


def dim_property(spark: SparkSession, root: str) -> DataFrame:
    """All property configuration versions; published as the property history table."""
    return model(spark, root).dims.property


def dim_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    """All neighbourhood versions; published as the neighbourhood history table."""
    return model(spark, root).dims.neighbourhood


def dim_lga(spark: SparkSession, root: str) -> DataFrame:
    """The LGA versions from the bridge; published as the LGA history table."""
    return model(spark, root).dims.lga


# ---------------------------------------------------------------- star

def listing_monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One row per listing and month: activity, mean price and rating, stays and revenue."""
    return model(spark, root).rollup


def resolve_listing_lgas(spark: SparkSession, root: str) -> DataFrame:
    """LGA codes of each listing-month's listing and host locations (name first, then suburb)."""
    m = model(spark, root)
    return star.resolve_listing_lgas(m.rollup, m.bridge, m.current_lgas).select(
        "listing_id", "fact_month", "listing_lga_code", "host_lga_code")


def warn_on_repeated_grain(fact: DataFrame) -> int:
    """Log how many listing-months repeat in the fact; never fails a build."""
    repeated = star.fact_grain_check(fact).count()
    if repeated:
        log.warning("fact_listing_monthly: %d listing-months have more than one row "
                    "(a suburb maps to several LGAs)", repeated)
    return repeated


def fact_listing_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The monthly fact, published partitioned by month, with a grain warning."""
    fact = model(spark, root).fact
    warn_on_repeated_grain(fact)
    return fact


def fact_grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Listing-months that repeat in the fact, with how many LGA ids caused it."""
    return star.fact_grain_check(model(spark, root).fact)


def trailing_window_fact(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of the twelve months ending at the latest month in the data."""
    from staystar.operators.joins import trailing_months
    return trailing_months(model(spark, root).fact, n=12)


# ---------------------------------------------------------------- marts

def mart_listing_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    """Monthly KPIs per listing neighbourhood."""
    return model(spark, root).mart_listing_neighbourhood


def mart_property_type(spark: SparkSession, root: str) -> DataFrame:
    """Monthly KPIs per property type, room type and capacity."""
    return model(spark, root).mart_property_type


def mart_host_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    """Monthly distinct hosts and estimated revenue per host LGA."""
    return model(spark, root).mart_host_neighbourhood


# ---------------------------------------------------------------- analyses

def lga_revenue_per_active(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per active listing of each known listing LGA over the trailing year."""
    m = model(spark, root)
    return analyses.lga_revenue_per_active(m.fact, m.dims).drop("rev_per_active_exact")


def lga_revenue_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Top and bottom three LGAs by revenue per active listing, with demographics."""
    m = model(spark, root)
    return analyses.lga_revenue_extremes(m.fact, m.dims, m.sources.census_g01, m.sources.census_g02)


def age_revenue_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of LGA median age with neighbourhood revenue per active listing."""
    m = model(spark, root)
    return analyses.age_revenue_correlation(m.fact, m.dims, m.sources.census_g02)


def best_listing_configuration(spark: SparkSession, root: str) -> DataFrame:
    """Configuration with the most stays in each of the five top-earning neighbourhoods."""
    m = model(spark, root)
    return analyses.best_listing_configuration(m.fact, m.dims)


def host_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Multi-listing host versions whose active listings sit in one LGA versus several."""
    m = model(spark, root)
    return analyses.host_concentration(m.fact, m.dims)


def host_concentration_by_host_id(spark: SparkSession, root: str) -> DataFrame:
    """Host concentration counting real host ids instead of host versions."""
    m = model(spark, root)
    return analyses.host_concentration(m.fact, m.dims, by_host_id=True)


def mortgage_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per LGA, single-listing host versions earning a year of the median mortgage."""
    m = model(spark, root)
    return analyses.mortgage_coverage(m.fact, m.dims, m.sources.census_g02)


def mortgage_coverage_by_host_id(spark: SparkSession, root: str) -> DataFrame:
    """Mortgage coverage counting real host ids instead of host versions."""
    m = model(spark, root)
    return analyses.mortgage_coverage(m.fact, m.dims, m.sources.census_g02, by_host_id=True)


def revenue_demographics_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of LGA revenue per active listing on census demographics."""
    m = model(spark, root)
    return analyses.revenue_demographics_regression(spark, m.fact, m.dims, m.sources.census_g01,
                                                    m.sources.census_g02)


# ---------------------------------------------------------------- dashboards

def kpi_active_listings(spark: SparkSession, root: str, month=None) -> DataFrame:
    """Distinct active listings in the fact, optionally in one month."""
    return dashboards.kpi_active_listings(model(spark, root).fact, month)


def kpi_estimated_revenue(spark: SparkSession, root: str, month=None) -> DataFrame:
    """Total estimated revenue in the fact, optionally in one month."""
    return dashboards.kpi_estimated_revenue(model(spark, root).fact, month)


def active_listings_trend(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active listings per month."""
    return dashboards.active_listings_trend(model(spark, root).fact)


def neighbourhood_revenue(spark: SparkSession, root: str, month=None) -> DataFrame:
    """Revenue per active listing by neighbourhood for the latest (or a given) mart month."""
    m = model(spark, root)
    return dashboards.neighbourhood_revenue(dashboards.month_mart(m.fact, m.dims, month))


def neighbourhood_median_price(spark: SparkSession, root: str, month=None) -> DataFrame:
    """Median active price by neighbourhood for the latest (or a given) mart month."""
    m = model(spark, root)
    return dashboards.neighbourhood_median_price(dashboards.month_mart(m.fact, m.dims, month))


def neighbourhood_superhost_rate(spark: SparkSession, root: str, month=None) -> DataFrame:
    """Superhost rate by neighbourhood for the latest (or a given) mart month."""
    m = model(spark, root)
    return dashboards.neighbourhood_superhost_rate(dashboards.month_mart(m.fact, m.dims, month))


def host_lga_revenue(spark: SparkSession, root: str, month=None) -> DataFrame:
    """Mean estimated revenue per host by host LGA across months."""
    return dashboards.host_lga_revenue(model(spark, root).mart_host_neighbourhood, month)


def property_type_performance(spark: SparkSession, root: str, month=None, accommodates=None) -> DataFrame:
    """Mean revenue per active listing by property and room type across months."""
    return dashboards.property_type_performance(model(spark, root).mart_property_type, month, accommodates)


def occupancy_by_property(spark: SparkSession, root: str, month=None) -> DataFrame:
    """Total stays by property configuration across months."""
    return dashboards.occupancy_by_property(model(spark, root).mart_property_type, month)


def fact_slice(spark: SparkSession, root: str, month=None, active=None) -> DataFrame:
    """Fact rows filtered by optional month and activity."""
    return dashboards.fact_slice(model(spark, root).fact, month, active)


def approx_distinct_hosts_by_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimates of distinct hosts and active listings per neighbourhood-month."""
    m = model(spark, root)
    return dashboards.approx_distinct_hosts_by_neighbourhood(m.fact, m.dims)


def approx_median_price_by_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    """Quantile-summary median of active prices per neighbourhood-month."""
    m = model(spark, root)
    return dashboards.approx_median_price_by_neighbourhood(m.fact, m.dims)


# ---------------------------------------------------------------- history replay

def host_history_replay(spark: SparkSession, root: str) -> DataFrame:
    """Host history rebuilt by merging the monthly loads one after another."""
    return history.host_history_replay(spark, read_sources(spark, root),
                                       new_workspace(spark, "host_history_replay"))


def scd2_close_missing(spark: SparkSession, root: str) -> DataFrame:
    """Host history from month-by-month state, closing hosts absent from a month."""
    return history.host_history_month_by_month(spark, read_sources(spark, root),
                                               new_workspace(spark, "host_history_monthly"))


# ---------------------------------------------------------------- data tests

def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every declared not-null column."""
    return warehouse.not_null_violations(model(spark, root))


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key values occurring more than once where uniqueness is declared."""
    return warehouse.unique_violations(model(spark, root))


def orphan_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Fact foreign keys with no dimension row, per relationship."""
    return warehouse.orphan_key_violations(model(spark, root))


def accepted_value_violations(spark: SparkSession, root: str) -> DataFrame:
    """Boolean columns holding values other than true and false."""
    return warehouse.accepted_value_violations(model(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All declared data tests of a freshly built warehouse, one row per test."""
    wh = warehouse.backfill(spark, read_sources(spark, root), new_workspace(spark, "warehouse"),
                            on_quality_failure="skip")
    return warehouse.quality_report(wh)


def output_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the main relations of a freshly built warehouse."""
    wh = warehouse.backfill(spark, read_sources(spark, root), new_workspace(spark, "warehouse"),
                            on_quality_failure="skip")
    return warehouse.output_row_counts(wh)


def min_rows_gate(spark: SparkSession, root: str) -> DataFrame:
    """Row counts against their minimums; raises when a relation is below its minimum."""
    wh = warehouse.backfill(spark, read_sources(spark, root), new_workspace(spark, "warehouse"),
                            on_quality_failure="skip")
    return warehouse.min_rows_gate(wh)


# ---------------------------------------------------------------- warehouse builds
# The declared tests include two that the provided extracts always fail (a
# listing location with no LGA, and lines whose scrape date cannot be
# read), so these jobs log failed tests instead of stopping; call the
# ``staystar.plans.warehouse`` functions with on_quality_failure="raise"
# to stop a build on any failure.

def backfill_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build the whole warehouse in one pass; returns the written fact."""
    wh = warehouse.backfill(spark, read_sources(spark, root), new_workspace(spark, "warehouse"),
                            on_quality_failure="warn")
    return wh.fact


def bootstrap_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Start a warehouse from the first month; returns raw table row counts."""
    return warehouse.bootstrap(spark, read_sources(spark, root), new_workspace(spark, "warehouse"),
                               on_quality_failure="warn")


def apply_month_extract(spark: SparkSession, root: str) -> DataFrame:
    """Load the months one by one (bootstrap, then one apply per month); returns the fact."""
    wh = warehouse.sequential_build(spark, read_sources(spark, root), new_workspace(spark, "warehouse"),
                                    on_quality_failure="warn")
    return wh.fact


def room_type_revenue_by_lga(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per active listing by listing LGA and room type over the trailing year."""
    m = model(spark, root)
    return analyses.room_type_revenue_by_lga(m.fact, m.dims)


# ---------------------------------------------------------------- market

def market_overview_by_filter(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Market KPIs under every value of each dashboard filter; ``filters`` narrow the fact first."""
    m = model(spark, root)
    return market.market_overview_by_filter(m.fact, m.dims, **filters)


def lga_stays_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Stays expected per listing LGA next month, with a backtest on the latest month."""
    m = model(spark, root)
    return market.lga_stays_forecast(m.fact, m.dims)


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue from clean listings to fact and marts."""
    m = model(spark, root)
    return market.revenue_reconciliation(m.clean, m.fact)


def host_churn(spark: SparkSession, root: str) -> DataFrame:
    """Hosts that appear for the last time, per month, and the revenue they leave behind."""
    return market.host_churn(model(spark, root).clean)


def host_market_share_by_lga(spark: SparkSession, root: str) -> DataFrame:
    """How much of an LGA's revenue its largest host takes and how few hosts earn half of it."""
    m = model(spark, root)
    return market.host_market_share_by_lga(m.fact, m.dims, m.rollup)


def supply_vs_census(spark: SparkSession, root: str) -> DataFrame:
    """Short-stay supply per resident and its revenue against local rent, per LGA."""
    m = model(spark, root)
    return market.supply_vs_census(m.fact, m.dims, m.sources.census_g01, m.sources.census_g02)


def like_for_like_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Nightly prices followed on listings that both months have, per LGA and overall."""
    m = model(spark, root)
    return market.like_for_like_price_index(m.rollup, star.resolve_listing_lgas(m.rollup, m.bridge, m.current_lgas))


def load_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size, quality and freshness of every file load; sudden changes in size are logged."""
    summary = publish(market.load_run_summary(read_sources(spark, root).listings), f"{new_workspace(spark, 'loads')}/summary")
    for line in market.sudden_changes(summary):
        log.warning("sudden change in size: %s", line)
    return summary


def warehouse_as_of_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the months one by one and show how each load revises figures already reported."""
    path = new_workspace(spark, "warehouse")
    warehouse.sequential_build(spark, read_sources(spark, root), path, on_quality_failure="warn")
    return warehouse.loads_compared(spark, path)
