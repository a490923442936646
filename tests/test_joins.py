"""As-of lookups, trailing windows and checked broadcasts on hand-made rows."""

from __future__ import annotations

import datetime as dt

from staystar.operators.joins import point_in_time_join, trailing_months

TS = dt.datetime


def test_point_in_time_edges(spark):
    dim = spark.createDataFrame(
        [("v1", "a", TS(2020, 5, 12), TS(2020, 6, 12)), ("v2", "a", TS(2020, 6, 12), None)],
        "dim_id string, k string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    facts = spark.createDataFrame(
        [(1, "a", TS(2020, 6, 12)),   # equal to valid_to: the next version
         (2, "a", TS(2020, 5, 1)),    # before the first version
         (3, None, TS(2020, 6, 1)),   # NULL key never matches
         (4, "a", TS(2020, 5, 20)),
         (5, "b", TS(2020, 5, 20))],
        "id int, k string, ts timestamp_ntz")
    got = {r.id: r.dim_id for r in point_in_time_join(facts, dim, [("k", "k")], "ts", "dim_id").collect()}
    assert got == {1: "v2", 2: "-1", 3: "-1", 4: "v1", 5: "-1"}


def test_trailing_months_anchor_on_the_data(spark):
    months = [dt.date(2019, m, 1) for m in range(1, 13)] + [dt.date(2020, m, 1) for m in range(1, 4)]
    df = spark.createDataFrame([(m,) for m in months], "fact_month date")
    kept = sorted(r.fact_month for r in trailing_months(df, n=12).collect())
    assert kept[0] == dt.date(2019, 4, 1) and kept[-1] == dt.date(2020, 3, 1) and len(kept) == 12
    assert trailing_months(df.where("false"), n=12).count() == 0
