"""Builders for small hand-made raw inputs (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from staystar.sources.raw import LISTING_COLUMNS, RawSources

LANDED = dt.datetime(2020, 7, 3, 2, 0)


def listing_line(listing_id="1", scrape_id="20200510000000", scraped_date="2020-05-10", host_id="10",
                 host_name="Host Ten", host_since="2015-01-01", host_is_superhost="f",
                 host_neighbourhood="Alpha", listing_neighbourhood="Alpha",
                 property_type="Entire house", room_type="Entire home/apt", accommodates="2",
                 price="$100.00", has_availability="t", availability_30="20", number_of_reviews="3",
                 review_scores_rating="90", source_file="05_2020.csv", landed_at=LANDED):
    values = dict(listing_id=listing_id, scrape_id=scrape_id, scraped_date=scraped_date, host_id=host_id,
                  host_name=host_name, host_since=host_since, host_is_superhost=host_is_superhost,
                  host_neighbourhood=host_neighbourhood, listing_neighbourhood=listing_neighbourhood,
                  property_type=property_type, room_type=room_type, accommodates=accommodates, price=price,
                  has_availability=has_availability, availability_30=availability_30,
                  number_of_reviews=number_of_reviews, review_scores_rating=review_scores_rating)
    subs = {c: "10" for c in LISTING_COLUMNS[17:]}
    return tuple([values.get(c, subs.get(c)) for c in LISTING_COLUMNS] + [source_file, landed_at])


LISTING_SCHEMA = ", ".join(f"{c} string" for c in LISTING_COLUMNS) + ", source_file string, landed_at timestamp_ntz"


def listings_df(spark, lines):
    return spark.createDataFrame(lines, LISTING_SCHEMA)


def census_g01_rows(codes):
    bands = ["0_4", "5_14", "15_19", "20_24", "25_34", "35_44", "45_54", "55_64", "65_74", "75_84"]
    cols = ["lga_code_2016", "tot_p_m", "tot_p_f", "tot_p_p"]
    for b in bands:
        cols += [f"age_{b}_yr_m", f"age_{b}_yr_f", f"age_{b}_yr_p"]
    cols += ["age_85ov_m", "age_85ov_f", "age_85ov_p"]
    rows = []
    for code in codes:
        row = {c: "10" for c in cols}
        row["lga_code_2016"] = f"LGA{code}"
        row["tot_p_p"] = "110"
        rows.append(tuple(row[c] for c in cols))
    return rows, cols


def sources(spark, lines, lgas=(("10050", "Alpha"),), suburbs=(("ALPHA", "BETA"),), mortgage="2000"):
    listings = listings_df(spark, lines)
    codes = spark.createDataFrame(list(lgas), "lga_code string, lga_name string")
    subs = spark.createDataFrame([(a, b, None, None) for a, b in suburbs],
                                 "lga_name string, suburb_name string, extra_1 string, extra_2 string")
    g01_rows, g01_cols = census_g01_rows([c for c, _ in lgas])
    g01 = spark.createDataFrame(g01_rows, ", ".join(f"{c} string" for c in g01_cols))
    g02 = spark.createDataFrame(
        [(f"LGA{c}", "40", mortgage, "700", "400", "1800", "1.1", "1500", "2.6") for c, _ in lgas],
        "lga_code_2016 string, median_age_persons string, median_mortgage_repay_monthly string, "
        "median_tot_prsnl_inc_weekly string, median_rent_weekly string, median_tot_fam_inc_weekly string, "
        "average_num_psns_per_bedroom string, median_tot_hhd_inc_weekly string, average_household_size string")
    return RawSources(listings, codes, subs, g01, g02)
