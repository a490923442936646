"""A monthly load that lands as several files keeps all its lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staystar.plans import silver, warehouse
from staystar.streaming import extracts
from tests.rows import LANDED, listing_line, listings_df


def test_files_of_one_load_add_up_over_batches_and_restarts(spark, tmp_path):
    landing, raw, checkpoint = (str(tmp_path / name) for name in ("landing", "raw", "checkpoint"))

    def land(ids, when=LANDED):
        rows = listings_df(spark, [listing_line(i, landed_at=when) for i in ids])
        rows.repartition(2).write.mode("append").parquet(landing)

    def loaded():
        return sorted(r.listing_id for r in extracts.ingest_new_extracts(spark, landing, raw, checkpoint, 1).collect())

    land(["1", "2", "3", "4"])
    assert loaded() == ["1", "2", "3", "4"]
    land(["5", "6"])  # the rest of the same load, after a restart
    assert loaded() == ["1", "2", "3", "4", "5", "6"]
    land(["1", "2", "7"], LANDED + dt.timedelta(hours=3))  # the file again
    assert loaded() == ["1", "2", "7"]


def _without_size_guess(spark, choose, lines) -> str:
    """The plan of ``choose`` when table sizes suggest no broadcast, as with large extracts."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        return choose(lines)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_landed_lines_are_not_gathered_by_load(spark):
    lines = extracts.monthly_lines(listings_df(spark, [listing_line("1")])).withColumn("landed", F.lit(1))
    assert "SortMergeJoin" not in _without_size_guess(spark, extracts.latest_landed, lines)


def test_lines_are_not_gathered_by_file(spark):
    assert "SortMergeJoin" not in _without_size_guess(spark, warehouse.latest_file_loads, listings_df(spark, [listing_line("1")]))


def test_stored_and_new_rows_are_merged_in_one_step(spark, tmp_path):
    steps = []

    def merge(rows):
        steps.append(rows)
        return rows.distinct()

    for name in ("a", "b"):
        extracts.merge_by_month(spark.createDataFrame([(202005, name)], "month int, name string"), str(tmp_path), merge)
    assert len(steps) == 2


def test_latest_observation_is_chosen_before_the_shuffle(spark):
    lines = silver.typed_lines(listings_df(spark, [listing_line("1")]))
    plan = extracts.latest_observations(lines, ["listing_id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2 and "Aggregate" not in plan
