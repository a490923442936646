"""Deduplication of observations: text order of scrape ids, NULL winning, deterministic ties."""

from __future__ import annotations

import datetime as dt

from staystar.plans import silver
from staystar.sources.raw import scan_monthly_extracts
from tests.rows import listing_line, listings_df


def clean_of(spark, lines):
    return silver.clean_listings(silver.typed_lines(scan_monthly_extracts(listings_df(spark, lines))))


def test_scrape_id_compares_as_text(spark):
    rows = clean_of(spark, [listing_line(scrape_id="9", price="$1.00"), listing_line(scrape_id="10", price="$2.00")])
    assert [(r.scrape_id, str(r.price)) for r in rows.collect()] == [("9", "1.00")]


def test_null_scrape_id_wins(spark):
    rows = clean_of(spark, [listing_line(scrape_id="9"), listing_line(scrape_id=None, price="$5.00")])
    assert [r.scrape_id for r in rows.collect()] == [None]


def test_ties_break_on_other_columns(spark):
    lines = [listing_line(scrape_id="5", host_name="Zed"), listing_line(scrape_id="5", host_name="Amy"),
             listing_line(scrape_id="5", host_name=None)]
    assert [r.host_name for r in clean_of(spark, lines).collect()] == ["Amy"]


def test_null_date_is_its_own_group_and_misnamed_files_are_ignored(spark):
    lines = [listing_line(scraped_date="May 2020"), listing_line(scraped_date=None, scrape_id="1"),
             listing_line(scraped_date="2020-05-10"), listing_line(source_file="13_2020.csv"),
             listing_line(source_file="05_2020_old.csv"), listing_line(listing_id=" "),
             listing_line(listing_id=None)]
    rows = clean_of(spark, lines).collect()
    assert sorted((r.listing_id, r.scraped_date) for r in rows if r.scraped_date) == [(1, dt.date(2020, 5, 10))]
    assert len([r for r in rows if r.scraped_date is None]) == 1


def test_dedupe_report(spark):
    lines = [listing_line(scrape_id="9"), listing_line(scrape_id="9"), listing_line(scrape_id="10")]
    typed = silver.typed_lines(scan_monthly_extracts(listings_df(spark, lines)))
    r = silver.dedupe_observations(typed).first()
    assert (r.raw_lines, r.distinct_scrape_ids, r.winning_scrape_id) == (3, 2, "9")
