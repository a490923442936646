"""Type 2 history: the merge rule on hand-made states and the one-pass build against a replay."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staystar.operators.scd2 import empty_history, scd2_merge
from staystar.plans import history, jobs, silver
from staystar.sources.raw import scan_monthly_extracts
from tests.conftest import data_dir
from tests.rows import listing_line, sources

ATTRS = ["name"]
TS = dt.datetime


def state(spark, rows):
    return spark.createDataFrame(rows, "k long, name string, updated_at timestamp_ntz")


def versions(df):
    return sorted((r["k"], r["name"], r["valid_from"], r["valid_to"]) for r in df.collect())


def test_new_key_opens_a_version(spark):
    cur = state(spark, [(1, "a", TS(2020, 5, 10))])
    h = scd2_merge(empty_history(cur, "k", ATTRS), cur, "k", ATTRS)
    assert versions(h) == [(1, "a", TS(2020, 5, 10), None)]


def test_same_time_with_changed_name_changes_nothing(spark):
    first = state(spark, [(1, "a", TS(2020, 5, 10))])
    h = scd2_merge(empty_history(first, "k", ATTRS), first, "k", ATTRS)
    h = scd2_merge(h, state(spark, [(1, "b", TS(2020, 5, 10))]), "k", ATTRS)
    assert versions(h) == [(1, "a", TS(2020, 5, 10), None)]


def test_later_time_without_change_opens_a_version(spark):
    first = state(spark, [(1, "a", TS(2020, 5, 10))])
    h = scd2_merge(empty_history(first, "k", ATTRS), first, "k", ATTRS)
    h = scd2_merge(h, state(spark, [(1, "a", TS(2020, 6, 10))]), "k", ATTRS)
    assert versions(h) == [(1, "a", TS(2020, 5, 10), TS(2020, 6, 10)), (1, "a", TS(2020, 6, 10), None)]


def test_missing_key_is_closed_at_as_of_and_reopens(spark):
    first = state(spark, [(1, "a", TS(2020, 5, 10)), (2, "x", TS(2020, 5, 11))])
    h = scd2_merge(empty_history(first, "k", ATTRS), first, "k", ATTRS)
    h = scd2_merge(h, state(spark, [(2, "x", TS(2020, 6, 11))]), "k", ATTRS,
                   as_of=F.lit(TS(2020, 7, 1)), close_missing=True)
    assert (1, "a", TS(2020, 5, 10), TS(2020, 7, 1)) in versions(h)
    h = scd2_merge(h, state(spark, [(1, "b", TS(2020, 7, 9)), (2, "x", TS(2020, 7, 11))]), "k", ATTRS,
                   as_of=F.lit(TS(2020, 8, 1)), close_missing=True)
    assert (1, "b", TS(2020, 7, 9), None) in versions(h)


def test_merge_is_idempotent(spark):
    cur = state(spark, [(1, "a", TS(2020, 5, 10)), (2, None, TS(2020, 5, 12))])
    once = scd2_merge(empty_history(cur, "k", ATTRS), cur, "k", ATTRS)
    twice = scd2_merge(once, cur, "k", ATTRS)
    assert versions(once) == versions(twice)


@pytest.fixture(scope="module")
def odd_dims(spark):
    root = data_dir("odd")
    return jobs.dim_host(spark, root), jobs.host_history_replay(spark, root)


def test_one_pass_history_equals_replay(odd_dims):
    one_pass, replay = odd_dims
    assert one_pass.count() == replay.count()
    assert one_pass.exceptAll(replay).count() == 0 and replay.exceptAll(one_pass).count() == 0


def test_versions_never_overlap(odd_dims):
    one_pass, _ = odd_dims
    rows = sorted((r["host_id"], r["valid_from"], r["valid_to"]) for r in one_pass.collect())
    for (k1, _, to1), (k2, from2, _) in zip(rows, rows[1:]):
        if k1 == k2:
            assert to1 == from2


def test_history_does_not_depend_on_partitioning(spark):
    from staystar.plans.pipeline import WarehouseModel
    from staystar.sources.raw import read_sources

    src = read_sources(spark, data_dir("sf0.001"))
    a = WarehouseModel(src).dims.host
    shuffled = src.__class__(src.listings.repartition(7, "host_name"), src.lga_codes, src.lga_suburbs,
                             src.census_g01, src.census_g02)
    b = WarehouseModel(shuffled).dims.host
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rows_held_after_each_load_match_clean_listings(spark, tmp_path):
    lines = [listing_line("1", "20200510000000", "2020-05-10", host_name="First"),
             listing_line("1", "20200511000000", "2020-05-10", host_name="Second", source_file="06_2020.csv"),
             listing_line("1", "20200509000000", "2020-05-10", host_name="Older", source_file="07_2020.csv"),
             listing_line("1", "20200512000000", "2020-05-10", host_id=None, source_file="08_2020.csv"),
             listing_line("2", "20200510000000", "2020-05-12", host_id="20", source_file="06_2020.csv"),
             listing_line("2", "20200510000000", "2020-05-12", host_id="20", source_file="07_2020.csv")]
    given = sources(spark, lines)
    rows = history._host_rows_by_load(given, str(tmp_path))
    typed = silver.typed_lines(scan_monthly_extracts(given.listings))
    for load in range(1, 5):
        held = rows.where((F.col("file_order") <= load) & (F.col("until").isNull() | (F.col("until") > load)))
        clean = silver.host_rows(silver.clean_listings(typed.where(F.col("file_order") <= load)))
        columns = ["host_id", *silver.HOST_ATTRIBUTES, "updated_at"]
        assert sorted(map(str, held.select(columns).collect())) == sorted(map(str, clean.select(columns).collect()))
