"""Market jobs on small made-up rows with results worked out by hand, and the overview by brute force."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from staystar.plans import analyses, dashboards, market, star
from staystar.plans.pipeline import WarehouseModel
from staystar.session import new_workspace
from tests.rows import listing_line, listings_df, sources


def month_line(listing, month, **values):
    date = f"2020-{month:02d}-10"
    return listing_line(listing, date.replace("-", "") + "000000", date, source_file=f"{month:02d}_2020.csv", **values)


def lines():
    flat, room = {"property_type": "Apartment"}, {"room_type": "Private room"}
    return [
        month_line("1", 5, host_id="10", price="$100.00", availability_30="20"),                                 # 1000
        month_line("2", 5, host_id="11", price="$200.00", availability_30="25", host_is_superhost="t", **flat),  # 1000
        month_line("3", 5, host_id="12", price="$50.00", availability_30="10", listing_neighbourhood="Gamma",    # 1000, two LGAs
                   host_neighbourhood="Gamma", **room),
        month_line("1", 6, host_id="10", price="$110.00", availability_30="20"),                                 # 1100
        month_line("2", 6, host_id="11", price="$220.00", has_availability="f", **flat),                         # inactive
        month_line("1", 7, host_id="10", price="$121.00", availability_30="0"),                                  # 3630
        month_line("3", 7, host_id="12", price="$100.00", availability_30="29", listing_neighbourhood="Gamma",   # 100
                   host_neighbourhood="Gamma", **room),
        month_line("4", 7, host_id="13", price=None, listing_neighbourhood="Nowhere"),                           # 0, no LGA
        listing_line("5", scraped_date="May 2020", source_file="05_2020.csv"),                                   # 1000, no date
    ]


@pytest.fixture(scope="module")
def model(spark):
    src = sources(spark, lines(), lgas=(("10050", "Alpha"), ("10060", "Delta")),
                  suburbs=(("ALPHA", "BETA"), ("ALPHA", "GAMMA"), ("DELTA", "GAMMA")))
    return WarehouseModel(src, workspace=new_workspace(spark, "market-test"))


def by(df, *keys):
    rows = df.collect()
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in rows}


def test_hosts_that_leave(model):
    found = by(market.host_churn(model.clean), "month")
    assert {m.month: tuple(r.values())[1:] for m, r in found.items()} == {
        5: (3, 0, 0, 0), 6: (2, 1, 50, 0)}  # host 12 returns in July; host 11 isn't seen after June


def test_revenue_from_listings_to_marts(model):
    found = by(market.revenue_reconciliation(model.clean, model.fact), "fact_month")
    assert tuple(found.pop(None).values())[1:] == (1000, 0, 0, 0, 0, 0)
    may, june, july = (found[m] for m in sorted(found))
    # Listing 3 and its host lie in a suburb of two LGAs each: four rows.
    assert (may["clean_revenue"], may["fact_revenue"], may["repeated_revenue"]) == (3000, 6000, 3000)
    assert (june["clean_revenue"], june["repeated_revenue"]) == (1100, 0)
    assert (july["clean_revenue"], july["repeated_revenue"]) == (3730, 300)


def test_largest_hosts(model):
    found = by(market.host_market_share_by_lga(model.fact, model.dims, model.rollup), "lga_code")
    assert tuple(found["10050"].values())[1:] == (3, 7830, 10, Decimal("73.18"), 1)
    assert tuple(found["10060"].values())[1:] == (1, 1100, 12, 100, 1)


def test_supply_against_census(model):
    found = by(market.supply_vs_census(model.fact, model.dims, model.sources.census_g01, model.sources.census_g02), "lga_code")
    alpha = found["10050"]
    assert (alpha["population"], alpha["active_listings"]) == (110, 2)
    assert alpha["revenue_per_listing_month"] == pytest.approx(7830 / 6)
    assert alpha["rent_multiple"] == pytest.approx(7830 / 6 / (400 * 52 / 12))


def test_prices_follow_matched_listings(model):
    located = star.resolve_listing_lgas(model.rollup, model.bridge, model.current_lgas)
    found = by(market.like_for_like_price_index(model.rollup, located), "lga_code", "fact_month")
    months = sorted({m for _, m in found})
    market_wide = [found[None, m] for m in months]
    assert [r["matched_listings"] for r in market_wide] == [0, 1, 1]
    assert [round(r["price_index"], 6) for r in market_wide] == [100, 110, 121]
    assert found["10060", months[2]]["price_ratio"] == pytest.approx(2)  # June has no row there


def test_forecast_repeats_a_steady_market_and_never_sees_the_latest_month(spark):
    steady = [month_line(str(i), m, availability_30="10", host_id=str(i)) for i in range(3) for m in (5, 6, 7, 8)]
    def forecast(rows):
        m = WarehouseModel(sources(spark, rows))
        return market.lga_stays_forecast(m.fact, m.dims).first()
    found = forecast(steady)
    assert (found.lga_code, found.forecast_month.month, found.latest_stays) == ("10050", 9, 60)
    assert found.predicted_stays == found.backtest_stays == pytest.approx(60)
    changed = forecast([*steady[:-1], month_line("2", 8, availability_30="30", host_id="2")])
    assert changed.latest_stays == 40 and changed.backtest_stays == found.backtest_stays


def rounded(value):
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def overview_by_brute_force(model, keep=lambda r: True):
    """The overview from plain lists of fact rows."""
    versions = {r.host_dim_id: r.host_is_superhost for r in model.dims.host.collect()}
    places = {r.neighbourhood_dim_id: r.listing_neighbourhood for r in model.dims.neighbourhood.collect()}
    kinds = {r.property_dim_id: r for r in model.dims.property.collect()}
    lgas = {}
    for r in model.dims.lga.collect():
        lgas.setdefault(r.lga_dim_id, set()).add(r.lga_name)
    groups = {}
    for r in model.fact.collect():
        kind = kinds.get(r.property_dim_id)
        values = {"none": [None], "listing_neighbourhood": [places.get(r.neighbourhood_dim_id)],
                  "host_neighbourhood_lga": lgas.get(r.host_lga_dim_id, [None]),
                  **{c: [None if kind is None or kind[c] is None else str(kind[c])] for c in ("property_type", "room_type", "accommodates")}}
        if keep({**{k: v for k, v in values.items()}, "month": r.fact_month}):
            for name, own in values.items():
                for value in own:
                    for month in (r.fact_month, None):
                        groups.setdefault((name, value, month), []).append(r)
    out = {}
    for key, rows in groups.items():
        hosts = {r.host_dim_id for r in rows} - {"-1"}
        prices = [r.avg_price for r in rows if r.active_flag and r.avg_price is not None]
        rate = rounded(Decimal(100 * sum(versions[h] for h in hosts)) / len(hosts)) if hosts else None
        out[key] = (len({r.listing_id for r in rows if r.active_flag}), sum(r.revenue_active for r in rows),
                    rounded(median(prices)) if prices else None, rate)
    return out


def overview(df):
    return {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()}


def test_overview_equals_brute_force_under_any_filters(model):
    assert overview(market.market_overview_by_filter(model.fact, model.dims)) == overview_by_brute_force(model)
    found = market.market_overview_by_filter(model.fact, model.dims, host_neighbourhood_lga="Delta", room_type="Private room",
                                             accommodates=2)
    assert overview(found) == overview_by_brute_force(
        model, lambda v: "Delta" in v["host_neighbourhood_lga"] and v["room_type"] == ["Private room"] and v["accommodates"] == ["2"])


def test_rows_that_count_once_per_filter(spark):
    rows = spark.createDataFrame([(1, "a", 5, False), (1, "a", 6, True), (1, "b", 6, None), (1, "a", 6, False), (2, None, 5, None)],
                                 "id long, kind string, fact_month int, active boolean")
    marked = market._counted_once(rows, "id", "active", ["none", "kind"]).collect()

    def counted(column, *by):
        return sorted((*[str(r[c]) for c in by], r[column]) for r in marked if r[column])

    assert counted("none_month", "id", "fact_month") == [("1", "5", 1), ("1", "6", 2), ("2", "5", 1)]
    assert counted("none_ever", "id") == [("1", 2), ("2", 1)]
    assert counted("kind_month", "id", "kind", "fact_month") == [("1", "a", "5", 1), ("1", "a", "6", 2), ("1", "b", "6", 1), ("2", "None", "5", 1)]
    assert counted("kind_ever", "id", "kind") == [("1", "a", 2), ("1", "b", 1), ("2", "None", 1)]


def test_summary_of_file_loads(spark):
    own = [*lines(), month_line("6", 6), month_line(None, 6), listing_line("7", scraped_date="2020-05-30", source_file="06_2020.csv"),
           listing_line("1", source_file="13_2020.csv")]
    found = by(market.load_run_summary(listings_df(spark, own)), "source_file")
    june = found["06_2020.csv"]
    assert (june["status"], june["lines"], june["listings"], june["unreadable_lines"], june["late_lines"]) == ("current", 5, 4, 1, 1)
    assert june["line_change_pct"] == 25 and june["days_to_land"] == 23
    assert found["05_2020.csv"]["unreadable_lines"] == 1 and found["05_2020.csv"]["line_change_pct"] is None
    assert found["13_2020.csv"]["status"] == "misnamed" and found["13_2020.csv"]["late_lines"] is None
    assert market.sudden_changes(market.load_run_summary(listings_df(spark, own)), 20) == [
        "06_2020.csv: 5 lines, +25.00% against the month before", "07_2020.csv: 3 lines, -40.00% against the month before"]


# --- analyses and dashboard datasets over the same rows ----------------------------------

def test_property_mart_and_its_datasets(model):
    found = {(r.property_type, r.room_type, r.month_year.month): r for r in model.mart_property_type.collect()}
    house = found["Entire house", "Entire home/apt", 5]
    assert (house.distinct_hosts, house.median_price, house.total_stays) == (1, 100, 10)
    assert found["Apartment", "Entire home/apt", 6].active_listings_rate == 0
    stays = by(dashboards.occupancy_by_property(model.mart_property_type), "property_type", "room_type")
    assert stays["Apartment", "Entire home/apt"]["total_stays"] == 5


def test_extremes_and_best_configuration(model):
    found = analyses.lga_revenue_extremes(model.fact, model.dims, model.sources.census_g01, model.sources.census_g02,
                                          k=1, min_active=0).collect()
    assert [(r.category, r.lga_code) for r in found][0] == ("Top 1", "10050")
    best = analyses.best_listing_configuration(model.fact, model.dims, k=1).collect()
    # Both of Gamma's months lie in two LGAs for listing and host: (20 + 1 nights) four times.
    assert [tuple(r) for r in best] == [("Gamma", "Entire house", "Private room", 2, 84)]
