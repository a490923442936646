"""Four observations of one host's two listings, traced through history, fact, marts and analyses.

Every value below follows from the rules by hand: a version starts at a
key's latest scrape date in a load while the fact looks up the month's
first scrape, so the earlier-scraped listing gets the previous version or
the unknown member, and a host counts once per version.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from staystar.plans import analyses, dashboards, marts
from staystar.plans.pipeline import WarehouseModel
from tests.rows import listing_line, sources

D = Decimal


@pytest.fixture(scope="module")
def model(spark):
    lines = [
        listing_line("1", "20200510000000", "2020-05-10", price="$100.00", availability_30="20",
                     source_file="05_2020.csv"),
        listing_line("2", "20200512000000", "2020-05-12", price="$200.00", availability_30="25",
                     source_file="05_2020.csv"),
        listing_line("1", "20200610000000", "2020-06-10", price="$100.00", availability_30="10",
                     source_file="06_2020.csv"),
        listing_line("2", "20200612000000", "2020-06-12", price="$200.00", has_availability="f",
                     availability_30="0", source_file="06_2020.csv"),
    ]
    return WarehouseModel(sources(spark, lines))


def test_host_versions(model):
    rows = sorted(model.dims.host.select("valid_from", "valid_to").collect())
    assert [tuple(r) for r in rows] == [
        (dt.datetime(2020, 5, 12), dt.datetime(2020, 6, 12)), (dt.datetime(2020, 6, 12), None)]


def test_fact(model):
    versions = {r["valid_from"].month: r["host_dim_id"] for r in model.dims.host.collect()}
    got = {(r["listing_id"], r["fact_month"].month): r for r in model.fact.collect()}
    assert len(got) == 4
    assert got[(1, 5)]["host_dim_id"] == "-1" and got[(1, 5)]["neighbourhood_dim_id"] == "-1"
    assert got[(2, 5)]["host_dim_id"] == versions[5]
    assert got[(1, 6)]["host_dim_id"] == versions[5]
    assert got[(2, 6)]["host_dim_id"] == versions[6]
    assert [(got[k]["active_flag"], got[k]["total_stays_active"], got[k]["revenue_active"])
            for k in [(1, 5), (2, 5), (1, 6), (2, 6)]] == [
        (True, 10, D("1000.00")), (True, 5, D("1000.00")), (True, 20, D("2000.00")), (False, 0, D("0.00"))]
    assert all(r["listing_lga_dim_id"] != "-1" and r["host_lga_dim_id"] != "-1" for r in got.values())


def test_neighbourhood_mart(model):
    rows = {r["month_year"].month: r for r in
            marts.mart_listing_neighbourhood(model.fact, model.dims).collect()}
    may, june = rows[5], rows[6]
    assert (may["active_listings_rate"], may["median_price"], may["distinct_hosts"], may["pct_change_active"],
            may["pct_change_inactive"], may["total_stays"], may["avg_estimated_revenue_per_active_listing"]) == (
        D("100.00"), D("200.00"), 1, None, None, 5, D("1000.00"))
    assert (june["active_listings_rate"], june["median_price"], june["distinct_hosts"],
            june["pct_change_active"], june["pct_change_inactive"], june["total_stays"],
            june["avg_estimated_revenue_per_active_listing"]) == (
        D("50.00"), D("100.00"), 2, D("0.00"), None, 20, D("2000.00"))


def test_host_mart(model):
    rows = marts.mart_host_neighbourhood(model.fact, model.dims).collect()
    assert sorted((r["month_year"].month, r["distinct_hosts"], r["estimated_revenue"],
                   r["estimated_revenue_per_host"]) for r in rows) == [
        (5, 2, D("2000.00"), D("1000.00")), (6, 2, D("2000.00"), D("1000.00"))]


def test_host_concentration(model):
    rows = analyses.host_concentration(model.fact, model.dims).collect()
    assert [tuple(r) for r in rows] == [("Concentrated (Single LGA)", 1, D("100.00"))]


def test_mortgage_coverage(model):
    rows = analyses.mortgage_coverage(model.fact, model.dims, model.sources.census_g02).collect()
    assert [tuple(r) for r in rows] == [("Alpha", 1, 0, D("0.00"))]


def test_dashboard_tiles(model):
    assert dashboards.kpi_active_listings(model.fact).first()[0] == 2
    assert dashboards.kpi_active_listings(model.fact, "2020-06-01").first()[0] == 1
    assert dashboards.kpi_estimated_revenue(model.fact).first()[0] == D("4000.00")
    assert [tuple(r) for r in dashboards.active_listings_trend(model.fact).collect()] == [
        (dt.date(2020, 5, 1), 2), (dt.date(2020, 6, 1), 1)]
