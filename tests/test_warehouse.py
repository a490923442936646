"""Stored warehouse: month-by-month loads equal the one-pass build; retries and order rules."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from staystar.plans import warehouse
from staystar.plans.pipeline import WarehouseModel
from staystar.session import shared_dir
from tests.rows import listing_line, sources


def lines():
    return [
        listing_line("1", "20200510000000", "2020-05-10", price="$100.00", availability_30="20"),
        listing_line("2", "20200512000000", "2020-05-12", price="$200.00", availability_30="25", host_id="11"),
        listing_line("1", "20200610000000", "2020-06-10", availability_30="10", source_file="06_2020.csv"),
        # A late May line delivered with June.
        listing_line("3", "20200529000000", "2020-05-29", source_file="06_2020.csv"),
        listing_line("2", "20200612000000", "2020-06-12", has_availability="f", availability_30="0",
                     host_id="11", source_file="06_2020.csv"),
        listing_line("2", "20200711000000", "2020-07-11", host_id="11", source_file="07_2020.csv"),
    ]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def built(spark):
    src = sources(spark, lines())
    path = f"{shared_dir(spark)}/wh-test-{uuid.uuid4().hex[:8]}"
    wh = warehouse.sequential_build(spark, src, path)
    return src, path, wh


def test_month_by_month_equals_one_pass(spark, built):
    src, _, wh = built
    batch = WarehouseModel(src)
    assert rows(wh.fact) == rows(batch.fact)
    assert rows(wh.dims.host) == rows(batch.dims.host)


def test_retrying_a_month_changes_nothing(spark, built):
    src, path, wh = built
    before = rows(wh.fact)
    again = warehouse.apply_month(spark, path, src.listings.where(F.col("source_file") == "07_2020.csv"), "skip")
    assert rows(again.fact) == before


def test_older_month_is_refused(spark, built):
    src, path, _ = built
    with pytest.raises(ValueError):
        warehouse.apply_month(spark, path, src.listings.where(F.col("source_file") == "05_2020.csv"))


def test_backfill_matches(spark, built):
    src, seq_path, _ = built
    # Re-read: the retry above replaced fact partitions under the earlier handle.
    wh = warehouse.StoredWarehouse(spark, seq_path)
    path = f"{shared_dir(spark)}/wh-test-{uuid.uuid4().hex[:8]}"
    one_pass = warehouse.backfill(spark, src, path, "skip")
    assert rows(one_pass.fact) == rows(wh.fact)
    counts = {r.relation: r.row_count for r in warehouse.output_row_counts(one_pass).collect()}
    assert counts["raw_listings"] == 6 and counts["fact_listing_monthly"] == rows(wh.fact).__len__()


def fresh(spark):
    return f"{shared_dir(spark)}/wh-test-{uuid.uuid4().hex[:8]}"


def file_lines(src, name):
    return src.listings.where(F.col("source_file") == name)


def test_reload_without_a_late_line_removes_its_month(spark):
    src, path = sources(spark, lines()[:5]), fresh(spark)
    warehouse.sequential_build(spark, src, path, "skip")
    without_late = file_lines(src, "06_2020.csv").where("listing_id <> '3'")
    again = warehouse.apply_month(spark, path, without_late, "skip")
    batch = WarehouseModel(sources(spark, [x for x in lines()[:5] if x[0] != "3"]))
    assert rows(again.fact) == rows(batch.fact)


def test_failed_load_stays_unseen_and_is_redone(spark):
    src, path = sources(spark, lines()), fresh(spark)
    warehouse.bootstrap(spark, src, path, "skip")
    before = rows(warehouse.StoredWarehouse(spark, path).fact)
    # Made up for the test: a location that no LGA has fails the relationship test.
    broken = file_lines(src, "06_2020.csv").withColumn("listing_neighbourhood", F.lit("Nowhere"))
    with pytest.raises(Exception, match="relationships"):
        warehouse.apply_month(spark, path, broken)
    assert rows(warehouse.StoredWarehouse(spark, path).fact) == before
    assert rows(warehouse.resume(spark, path, src.listings, "skip").fact) == rows(WarehouseModel(src).fact)


def test_bootstrap_again_starts_over(spark):
    src, path = sources(spark, lines()[:5]), fresh(spark)
    warehouse.sequential_build(spark, src, path, "skip")
    warehouse.bootstrap(spark, src, path, "skip")
    assert [p.month for p in warehouse.read_manifest(spark, path).periods] == [5]
    assert {r.fact_month.month for r in warehouse.StoredWarehouse(spark, path).fact.collect()} == {5}


def test_new_suburb_resolves_from_its_load_on(spark):
    moved = [*lines()[:2], listing_line("9", "20200610000000", "2020-06-10", listing_neighbourhood="Gamma",
                                        source_file="06_2020.csv")]
    src, path = sources(spark, moved), fresh(spark)
    warehouse.bootstrap(spark, src, path, "skip")
    newer = sources(spark, moved, lgas=(("10050", "Alpha"), ("10060", "Delta")), suburbs=(("ALPHA", "BETA"), ("DELTA", "GAMMA")))
    wh = warehouse.apply_month(spark, path, file_lines(src, "06_2020.csv"), "skip", newer)
    assert wh.dims.lga.count() == 2
    assert wh.fact.where("listing_id = 9 and listing_lga_dim_id <> '-1'").count() == 1


def test_month_after_a_failed_one_waits_until_it_is_redone(spark):
    src, path = sources(spark, lines()), fresh(spark)
    warehouse.bootstrap(spark, src, path, "skip")
    # Made up for the test: a location that no LGA has fails the relationship test.
    broken = file_lines(src, "06_2020.csv").withColumn("listing_neighbourhood", F.lit("Nowhere"))
    with pytest.raises(Exception, match="relationships"):
        warehouse.apply_month(spark, path, broken)
    with pytest.raises(ValueError, match="2020-06-01 didn't complete"):
        warehouse.apply_month(spark, path, file_lines(src, "07_2020.csv"), "skip")
    wh = warehouse.resume(spark, path, src.listings, "skip")
    assert [p.month for p in wh.manifest.periods] == [5, 6, 7]
    assert rows(wh.fact) == rows(WarehouseModel(src).fact)
    assert rows(wh.clean) == rows(WarehouseModel(src).clean)


def tables(wh):
    return [rows(t) for t in (wh.sources.listings, wh.sources.lga_suburbs, wh.clean, wh.bridge, wh.fact, wh.dims.host, wh.dims.lga)]


def test_failed_backfill_leaves_the_warehouse_and_earlier_loads_stay_readable(spark, built):
    src, path = sources(spark, lines()), fresh(spark)
    warehouse.sequential_build(spark, src, path, "skip")
    may, now = tables(warehouse.StoredWarehouse(spark, path, 1)), tables(warehouse.StoredWarehouse(spark, path))
    broken = sources(spark, [listing_line("8", listing_neighbourhood="Nowhere")], suburbs=(("ALPHA", "DELTA"),))
    with pytest.raises(Exception, match="relationships"):
        warehouse.backfill(spark, broken, path)
    assert tables(warehouse.StoredWarehouse(spark, path)) == now
    assert tables(warehouse.StoredWarehouse(spark, path, 1)) == may
    compared = {(r.as_of.month, r.fact_month.month): (r.estimated_revenue, r.revision) for r in warehouse.loads_compared(spark, path).collect()}
    assert compared[5, 5] == (2000, None) and compared[6, 5] == (3000, 1000) and compared[7, 5] == (3000, 0)


def test_new_lga_lists_correct_all_months(spark):
    own = [*lines(), listing_line("9", "20200513000000", "2020-05-13", listing_neighbourhood="Gamma", host_neighbourhood="Alpha")]
    src, path = sources(spark, own), fresh(spark)
    before = warehouse.backfill(spark, src, path, "skip")
    lists = {"lgas": (("10060", "Delta"),), "suburbs": (("DELTA", "GAMMA"),)}
    newer = sources(spark, own, **lists)
    after = warehouse.apply_lga_mapping(spark, path, newer.lga_codes, newer.lga_suburbs, "skip")
    assert rows(after.fact) == rows(WarehouseModel(newer).fact)
    lgas = {r.lga_code: (r.valid_from.year, r.valid_to is None) for r in after.dims.lga.collect()}
    assert lgas == {"10050": (1900, False), "10060": (1900, True)}
    effect = {r.lga_code: tuple(r)[1:] for r in warehouse.mapping_effect(before, after).collect()}
    assert effect == {"10050": (6, 0, 6000, 0), "10060": (0, 1, 0, 1000), "-1": (1, 6, 1000, 6000)}
    back = warehouse.apply_lga_mapping(spark, path, src.lga_codes, src.lga_suburbs, "skip")
    assert rows(back.fact) == rows(before.fact)


def test_lists_that_change_nothing_rebuild_no_month(spark):
    src, path = sources(spark, lines()), fresh(spark)
    before = warehouse.backfill(spark, src, path, "skip")
    after = warehouse.apply_lga_mapping(spark, path, src.lga_codes, src.lga_suburbs, "skip")
    assert after.manifest.folders[warehouse.FACT] == before.manifest.folders[warehouse.FACT]


def test_lga_code_with_two_names_keeps_the_grain(spark):
    src = sources(spark, lines()[:2], lgas=(("10050", "Alpha"), ("10050", "Alpha Shire")),
                  suburbs=(("ALPHA", "BETA"), ("ALPHA SHIRE", "GAMMA")))
    m = WarehouseModel(src)
    assert m.fact.count() == 2


def test_gate_raises_below_a_minimum(spark):
    with pytest.raises(Exception, match="fact_listing_monthly has 2 rows, needs 3"):
        warehouse.min_rows_gate(WarehouseModel(sources(spark, lines()[:2])), {"fact_listing_monthly": 3})
