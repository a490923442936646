"""Jobs without a SQL restatement, checked against brute force on the same data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staystar.plans import analyses, dashboards, marts
from staystar.plans.pipeline import WarehouseModel
from staystar.sources.raw import read_sources
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def model(spark):
    return WarehouseModel(read_sources(spark, data_dir("odd")))


def test_regression_matches_least_squares(spark, model):
    fit = {r.term: r for r in analyses.revenue_demographics_regression(
        spark, model.fact, model.dims, model.sources.census_g01, model.sources.census_g02).collect()}
    label = analyses.lga_revenue_per_active(model.fact, model.dims).where("rev_per_active IS NOT NULL")
    from staystar.functions.parsing import digits_code
    from staystar.plans import silver
    prof = silver.lga_age_profile(model.sources.census_g01, model.sources.census_g02)
    inc = silver.census_medians(model.sources.census_g02).select(
        digits_code("lga_code").alias("c"), F.col("median_weekly_household_income").cast("double").alias("inc"))
    rows = (label.join(prof, digits_code(label["lga_code"]) == prof["lga_code"])
            .join(inc, prof["lga_code"] == inc["c"])
            .select("rev_per_active", F.col("median_age").cast("double"),
                    F.col("avg_household_size").cast("double"), "inc", F.col("pct_age_65_plus").cast("double"))
            .dropna().collect())
    y = np.array([r[0] for r in rows])
    x = np.column_stack([np.ones(len(rows))] + [np.array([r[i] for r in rows]) for i in range(1, 5)])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert fit["intercept"].n_rows == len(rows)
    for term, b in zip(["intercept", *analyses.REGRESSION_FEATURES], beta):
        assert fit[term].coefficient == pytest.approx(b, rel=1e-6, abs=1e-6)
    r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert fit["intercept"].r2 == pytest.approx(r2, rel=1e-9)


def test_approximate_distinct_counts_are_close(model):
    exact = marts.mart_listing_neighbourhood(model.fact, model.dims)
    # Exact active listings per group, from the mart's own definition.
    rows = (model.fact.join(model.dims.host.select("host_dim_id"), "host_dim_id")
            .join(model.dims.neighbourhood.select("neighbourhood_dim_id", "listing_neighbourhood"),
                  "neighbourhood_dim_id")
            .groupBy("listing_neighbourhood", F.col("fact_month").alias("month_year"))
            .agg(F.count_distinct(F.when(F.col("active_flag"), F.col("listing_id"))).alias("active")))
    approx = dashboards.approx_distinct_hosts_by_neighbourhood(model.fact, model.dims)
    joined = (approx.join(exact, ["listing_neighbourhood", "month_year"]).join(rows, ["listing_neighbourhood",
                                                                                       "month_year"]))
    assert joined.count() == exact.count() == approx.count()
    for r in joined.collect():
        for est, real in ((r.approx_distinct_hosts, r.distinct_hosts), (r.approx_active_listings, r.active)):
            if real <= 10:
                assert est == real
            else:
                assert abs(est - real) <= 0.05 * real


def test_approximate_median_is_a_member_near_the_middle(model):
    approx = dashboards.approx_median_price_by_neighbourhood(model.fact, model.dims)
    rows = (model.fact.join(model.dims.host.select("host_dim_id"), "host_dim_id")
            .join(model.dims.neighbourhood.select("neighbourhood_dim_id", "listing_neighbourhood"),
                  "neighbourhood_dim_id")
            .where("active_flag AND avg_price IS NOT NULL")
            .groupBy("listing_neighbourhood", F.col("fact_month").alias("month_year"))
            .agg(F.sort_array(F.collect_list("avg_price")).alias("prices")))
    for r in approx.join(rows, ["listing_neighbourhood", "month_year"], "left").collect():
        if r.prices is None:
            assert r.approx_median_price is None
            continue
        n = len(r.prices)
        assert r.approx_median_price in r.prices
        rank = r.prices.index(r.approx_median_price) + 1
        last = n - r.prices[::-1].index(r.approx_median_price)
        middle = (n + 1) / 2
        slack = max(1, 0.01 * n)
        assert rank - slack <= middle <= last + slack
