"""Each data test catches a planted fault and passes on clean input."""

from __future__ import annotations

import pytest

from staystar.operators import quality as Q
from staystar.plans import warehouse
from staystar.plans.pipeline import WarehouseModel
from tests.rows import listing_line, sources


def test_not_null_counts(spark):
    df = spark.createDataFrame([(1, None), (None, "x"), (None, None)], "a long, b string")
    got = {r.column_name: r.null_rows for r in Q.null_counts(df, "t", ["a", "b"]).collect()}
    assert got == {"a": 2, "b": 2}


def test_duplicates_skip_nulls(spark):
    df = spark.createDataFrame([("1",), ("1",), (None,), (None,), ("2",)], "k string")
    assert [(r.key_value, r.occurrences) for r in Q.duplicate_values(df, "t", "k").collect()] == [("1", 2)]


def test_composite_key_skips_rows_with_null_part(spark):
    df = spark.createDataFrame([("1", None), ("1", None), ("1", "a"), ("1", "a")], "c string, s string")
    got = Q.duplicate_values(df, "t", Q.composite_key("c", "s")).collect()
    assert [(r.key_value, r.occurrences) for r in got] == [("1-a", 2)]


def test_orphans_respect_exemptions(spark):
    child = spark.createDataFrame([("a",), ("-1",), ("zz",), ("zz",), (None,)], "fk string")
    parent = spark.createDataFrame([("a",)], "id string")
    assert [(r.orphan_value, r.orphan_rows) for r in Q.orphan_keys(child, "fk", parent, "id", ["-1"]).collect()] \
        == [("zz", 2)]
    got = sorted((r.orphan_value, r.orphan_rows) for r in Q.orphan_keys(child, "fk", parent, "id").collect())
    assert got == [("-1", 1), ("zz", 2)]


def test_min_rows_gate(spark):
    counts = spark.createDataFrame([("a", 0), ("b", 5)], "relation string, row_count long")
    rows = {r.relation: r.ok for r in Q.min_rows_gate(counts, {"a": 1, "b": 1}).collect()}
    assert rows == {"a": False, "b": True}


@pytest.fixture(scope="module")
def clean_model(spark):
    lines = [listing_line("1", "20200510000000", "2020-05-10"),
             listing_line("2", "20200512000000", "2020-05-12")]
    return WarehouseModel(sources(spark, lines))


def test_both_tests_of_a_key_come_from_one_pass(spark):
    rows = Q.key_tests(spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id long"), "t", "id")
    assert sorted(map(tuple, rows.collect())) == [("t", "not_null:id", 2), ("t", "unique:id", 1)]
    assert str(rows._jdf.queryExecution().optimizedPlan()).count("LogicalRDD") == 1


def test_report_has_35_tests_and_passes_on_clean_input(clean_model):
    rows = warehouse.quality_report(clean_model).collect()
    assert len(rows) == 35
    assert all(r.passed for r in rows), [r for r in rows if not r.passed]
    Q.enforce(rows)


def test_report_catches_planted_faults(spark):
    lines = [listing_line("1", "20200510000000", "May 2020"),                       # unreadable date
             listing_line("2", "20200512000000", "2020-05-12", listing_neighbourhood="Nowhere")]
    model = WarehouseModel(sources(spark, lines, suburbs=(("ALPHA", "BETA"), ("ALPHA", "BETA"))))
    failed = {(r.relation, r.check) for r in warehouse.quality_report(model).collect() if not r.passed}
    assert failed == {("clean_listings", "not_null:updated_at"),
                      ("suburb_bridge", "unique:lga_code-suburb_name"),
                      ("fact_listing_monthly", "relationships:listing_lga_dim_id")}
    with pytest.raises(Q.QualityError):
        warehouse.run_quality_gate(model, "test")
