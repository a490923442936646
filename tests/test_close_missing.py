"""Month-by-month host history against a plain-Python replay of the snapshot rule."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from staystar.plans import history, silver
from staystar.session import shared_dir
from staystar.sources.raw import read_sources, scan_monthly_extracts
from tests.conftest import data_dir


def test_month_by_month_history_matches_python_replay(spark):
    src = read_sources(spark, data_dir("sf0.001"))
    got = history.host_history_month_by_month(spark, src, f"{shared_dir(spark)}/close-{uuid.uuid4().hex[:8]}")
    typed = silver.typed_lines(scan_monthly_extracts(src.listings))
    loads = sorted((r[0], r[1]) for r in typed.select("file_order", "period").distinct().collect())
    open_, closed = {}, []
    for load, period in loads:
        state = {r.host_id: r for r in silver.current_hosts(
            silver.clean_listings(typed.where(F.col("file_order") == load))).collect()}
        as_of = dt.datetime(period.year + period.month // 12, period.month % 12 + 1, 1)
        for host in list(open_):
            if host not in state:
                closed.append((host, open_[host][0], as_of))
                del open_[host]
        for host, row in state.items():
            if host not in open_:
                open_[host] = (row.updated_at, row)
            elif row.updated_at > open_[host][0]:
                closed.append((host, open_[host][0], row.updated_at))
                open_[host] = (row.updated_at, row)
    want = sorted(closed + [(h, start, None) for h, (start, _) in open_.items()])
    assert sorted((r.host_id, r.valid_from, r.valid_to) for r in got.collect()) == want
