"""Dimension history replayed load by load.

The one-pass history (``star.host_history`` and friends) is what a data
team runs.  These jobs replay the monthly loads one after another with the
snapshot merge, carrying the stored history from load to load, which is
how the history is maintained incrementally and how the one-pass build is
checked.  What the steps start from is written once, partitioned by load
number, so each step reads only the loads it needs and the loop's lineage
is cut at every stored history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staystar.operators.scd2 import empty_history, scd2_merge, with_version_id
from staystar.plans import silver
from staystar.session import publish
from staystar.sources.raw import RawSources, scan_monthly_extracts

HOST_HISTORY_COLUMNS = ["host_dim_id", "host_id", *silver.HOST_ATTRIBUTES, "valid_from", "valid_to"]


def _staged_typed(spark: SparkSession, sources: RawSources, path: str) -> tuple[DataFrame, list]:
    typed = silver.typed_lines(scan_monthly_extracts(sources.listings))
    staged = publish(typed, f"{path}/typed_lines", partition_by=["file_order"])
    loads = sorted((r["file_order"], r["period"]) for r in
                   staged.select("file_order", "period").distinct().collect())
    return staged, loads


def _host_rows_by_load(sources: RawSources, path: str) -> DataFrame:
    """Host columns of every observation that clean listings hold after some load.

    A row is held from its own load (``file_order``) until the load ``until`` replaces it
    (NULL: never), so the state after any load is a filter and lines are deduplicated once.
    """
    ranked = silver.ranked_observations(silver.typed_lines(scan_monthly_extracts(sources.listings)))
    group = Window.partitionBy("listing_id", "scraped_date").orderBy("file_order")
    held = ranked.where("winner_at_load").withColumn("until", F.lead("file_order").over(group))
    rows = silver.host_rows(held).where("until is null or until > file_order")
    return publish(rows.select("host_id", *silver.HOST_ATTRIBUTES, "updated_at", "until", "file_order"),
                   f"{path}/host_rows", partition_by=["file_order"])


def host_history_replay(spark: SparkSession, sources: RawSources, path: str) -> DataFrame:
    """Host history after merging the cumulative current state of loads 1..k, for k = 1..n.

    Each step closes an open host missing from the current state at the
    load's as-of time (the first day of the next month), which cannot
    happen with cumulative loads but keeps the rule whole.
    """
    rows = _host_rows_by_load(sources, path)
    lines = scan_monthly_extracts(sources.listings)
    loads = sorted(tuple(r) for r in lines.select("file_order", "period").distinct().collect())
    history = None
    for load, period in loads:
        clean = rows.where((F.col("file_order") <= load) & (F.col("until").isNull() | (F.col("until") > load)))
        current = silver.current_hosts(clean)
        if history is None:
            history = empty_history(current, "host_id", silver.HOST_ATTRIBUTES)
        as_of = F.add_months(F.lit(period), 1).cast("timestamp_ntz")
        merged = scd2_merge(history, current, "host_id", silver.HOST_ATTRIBUTES,
                            as_of=as_of, close_missing=True)
        history = publish(merged, f"{path}/host_history/load={load:04d}")
    if history is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in HOST_HISTORY_COLUMNS))
    return with_version_id(history, "host_id", "host_dim_id").select(*HOST_HISTORY_COLUMNS)


def host_history_month_by_month(spark: SparkSession, sources: RawSources, path: str) -> DataFrame:
    """Host history where each month's state comes from that month's file alone.

    Hosts drop out of a month and come back, so an open version whose host
    is absent is closed at the month's as-of time (the first day of the
    next month at midnight), and a returning host opens a new version at
    its own update time.
    """
    staged, loads = _staged_typed(spark, sources, path)
    history = None
    for load, period in loads:
        clean = silver.clean_listings(staged.where(F.col("file_order") == load))
        current = silver.current_hosts(clean)
        if history is None:
            history = empty_history(current, "host_id", silver.HOST_ATTRIBUTES)
        as_of = F.add_months(F.lit(period), 1).cast("timestamp_ntz")
        merged = scd2_merge(history, current, "host_id", silver.HOST_ATTRIBUTES,
                            as_of=as_of, close_missing=True)
        history = publish(merged, f"{path}/host_history_monthly/load={load:04d}")
    return with_version_id(history, "host_id", "host_dim_id").select(*HOST_HISTORY_COLUMNS)
