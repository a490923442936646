"""Tables that streams keep by month: what a batch writes, and what a failed or repeated one leaves."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from staystar.streaming import extracts
from tests.rows import listing_line, listings_df


def highest(rows):
    return rows.groupBy("month", "key").agg(F.max("value").alias("value"))


def batch(spark, *rows):
    return spark.createDataFrame(rows, "month int, key string, value int")


def table(spark, root):
    rows = extracts._rows_in(spark, root, extracts._slots_in_use(spark, root))
    return sorted((r.month, r.key, r.value) for r in rows.collect())


def files(root, month):
    return {(p, p.stat().st_mtime_ns) for p in Path(root, "months", f"month={month}").rglob("*.parquet")}


def test_a_batch_rewrites_only_the_months_that_it_touches(spark, tmp_path):
    root = str(tmp_path / "table")
    extracts.merge_by_month(batch(spark, (202005, "a", 1), (202006, "a", 5), (0, "x", 1)), root, highest)
    may = files(root, 202005)
    for value in (6, 2, 7):
        extracts.merge_by_month(batch(spark, (202006, "a", value), (202006, "b", 1)), root, highest)
    assert may and files(root, 202005) == may
    assert table(spark, root) == [(0, "x", 1), (202005, "a", 1), (202006, "a", 7), (202006, "b", 1)]
    assert len(list(Path(root, "months", "month=202006").iterdir())) == 2  # the version in use and the one before
    extracts.merge_by_month(batch(spark), root, highest)
    assert len(table(spark, root)) == 4


def test_a_batch_that_fails_before_its_log_entry_changes_nothing(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "table")
    extracts.merge_by_month(batch(spark, (202005, "a", 1)), root, highest)
    second = batch(spark, (202005, "a", 3), (202007, "a", 1))

    def broken(*args, **kwargs):
        raise OSError("storage is away")

    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", broken)
        with pytest.raises(OSError):
            extracts.merge_by_month(second, root, highest)
    assert table(spark, root) == [(202005, "a", 1)]
    for _ in range(2):  # the batch again, and once more as after a lost checkpoint entry
        extracts.merge_by_month(second, root, highest)
        assert table(spark, root) == [(202005, "a", 3), (202007, "a", 1)]


def test_an_empty_landing_folder_gives_empty_tables(spark, tmp_path):
    landing = str(tmp_path / "landing")
    listings_df(spark, [listing_line("1")]).where("false").write.parquet(landing)
    for job in (extracts.stream_clean_observations, extracts.stream_latest_listing_state,
                extracts.stream_active_listings_trend):
        assert job(spark, landing, str(tmp_path / job.__name__), str(tmp_path / f"{job.__name__}-log")).count() == 0
