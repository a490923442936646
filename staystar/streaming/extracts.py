"""Streaming jobs over landed extract files.

Each load of a monthly extract lands as one or more files; the streams
read them oldest first with a checkpoint, so a restart neither loses nor
repeats a file, however the files of a load fall into micro-batches.
``trigger(availableNow=True)`` processes what has landed and stops, which
is how a scheduled incremental run uses them.

Tables that a stream keeps current are stored by month.  A micro-batch is
merged with the stored rows of the months that it touches, and only these
months are written again, so the streams need no state of their own.  A
month has two slots: the new rows go to the one not in use, and a small log
says which one counts.  A failed batch leaves the log as it was, and a
replayed one merges the same lines once more, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staystar.operators.ranking import latest_per_key
from staystar.plans import silver
from staystar.session import existing_table
from staystar.sources.raw import LISTING_COLUMNS, file_period

LANDED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LISTING_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampNTZType())])

RAW_COLUMNS = [*LISTING_COLUMNS[:17], "source_file", "landed_at", "period"]


def landed_lines(spark: SparkSession, landing_dir: str, files_per_batch: int = 200) -> DataFrame:
    """Stream of landed lines, oldest file first, at most ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(LANDED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def monthly_lines(lines: DataFrame) -> DataFrame:
    """Lines of properly named monthly files, with their ``period`` (no ranking: stream-safe)."""
    return lines.withColumn("period", file_period()).where(F.col("period").isNotNull())


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


# ---------------------------------------------------------------- tables stored by month

def month_number(date: str) -> Column:
    """The month of a date as a number like 202005; 0 without a date."""
    return F.coalesce(F.year(date) * 100 + F.month(date), F.lit(0))


def _slots_in_use(spark: SparkSession, root: str) -> dict[int, tuple[int, int]]:
    """(slot, version) of each stored month."""
    log = existing_table(spark, f"{root}/log")
    if log is None:
        return {}
    last = log.groupBy("month").agg(F.max(F.struct("version", "slot")).alias("l"))
    return {r.month: (r.slot, r.version) for r in last.select("month", "l.slot", "l.version").collect()}


def _rows_in(spark: SparkSession, root: str, slots: dict[int, tuple[int, int]]) -> DataFrame:
    """Rows of the given months; the condition is on partition columns only."""
    wanted = [month * 10 + slot for month, (slot, _) in slots.items()]
    return spark.read.parquet(f"{root}/months").where((F.col("month") * 10 + F.col("slot")).isin(wanted)).drop("slot")


def merge_by_month(batch: DataFrame, root: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Bring the table at ``root`` up to date with ``batch``, which has a column ``month``.

    ``merge`` reduces rows to those that the table keeps.  It keeps ``month``,
    and gives the same for rows that it has seen before.
    """
    spark = batch.sparkSession
    touched = [r.month for r in batch.select("month").distinct().collect()]
    if not touched:
        return
    slots = _slots_in_use(spark, root)
    known = {m: slots[m] for m in touched if m in slots}
    rows = merge(batch.unionByName(_rows_in(spark, root, known)) if known else batch)  # new and stored rows in one shuffle
    second = [m for m, (slot, _) in known.items() if slot == 0]
    (rows.withColumn("slot", F.col("month").isin(second).cast("int")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month", "slot").parquet(f"{root}/months"))
    version = 1 + max((v for _, v in slots.values()), default=0)
    log = spark.createDataFrame([(m, int(m in second), version) for m in touched], "month int, slot int, version long")
    log.coalesce(1).write.mode("append").parquet(f"{root}/log")  # one file: all months of a batch count at once


def _kept_current(rows: DataFrame, root: str, checkpoint: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge all newly landed ``rows`` into the table at ``root`` and return the table."""
    spark = rows.sparkSession
    _run(rows.writeStream.foreachBatch(lambda batch, _: merge_by_month(batch, root, merge)), checkpoint)
    slots = _slots_in_use(spark, root)
    return _rows_in(spark, root, slots) if slots else spark.createDataFrame([], rows.schema)


# ---------------------------------------------------------------- jobs

def ingest_new_extracts(spark: SparkSession, landing_dir: str, raw_path: str, checkpoint: str,
                        files_per_batch: int = 200) -> DataFrame:
    """Write newly landed lines to the raw table and return the latest load of each monthly file.

    Lines are kept by period, landing time and micro-batch, so the files of one
    load add up over several batches while a replayed batch replaces only what
    it wrote itself.  Misnamed files are skipped.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = monthly_lines(batch).select(
            *RAW_COLUMNS, F.unix_micros(F.col("landed_at").cast("timestamp")).alias("landed"), F.lit(batch_id).alias("batch"))
        (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period", "landed", "batch").parquet(raw_path))

    _run(landed_lines(spark, landing_dir, files_per_batch).writeStream.foreachBatch(write), checkpoint)
    return latest_landed(spark.read.parquet(raw_path))


def latest_landed(raw: DataFrame) -> DataFrame:
    """Lines of the latest load of each period.

    The join is on partition columns, and its small side, a row per period, goes to the
    lines: joined by shuffling, all lines of a load would meet in one task.
    """
    last = raw.groupBy("period").agg(F.max("landed").alias("landed"))
    return raw.join(F.broadcast(last), ["period", "landed"], "left_semi").select(*RAW_COLUMNS)


def _typed_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    typed = silver.typed_lines(monthly_lines(landed_lines(spark, landing_dir)))
    return typed.select(*silver.CLEAN_COLUMNS, month_number("scraped_date").alias("month"))


def stream_clean_observations(spark: SparkSession, landing_dir: str, table_root: str,
                              checkpoint: str) -> DataFrame:
    """Keep the clean listings table up to date from the line stream.

    The winning line per (listing_id, scraped_date) is the first in a total order,
    so the result does not depend on arrival order and repeated lines change nothing.
    """
    def winners(lines: DataFrame) -> DataFrame:
        return latest_per_key(lines, ["listing_id", "scraped_date"], silver.dedupe_order())

    table = _kept_current(_typed_stream(spark, landing_dir), table_root, checkpoint, winners)
    return table.select(*silver.CLEAN_COLUMNS)


LATEST_STATE_COLUMNS = ["listing_id", "scrape_id", "scraped_date", "host_id", "host_name", "host_is_superhost",
                        "listing_neighbourhood", "property_type", "room_type", "accommodates", "price",
                        "has_availability", "availability_30", "updated_at"]


def latest_observations(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The line with the latest update per key, then the greatest scrape id (NULL highest), then every other column ascending."""
    return latest_per_key(lines, keys, [F.col("updated_at").desc_nulls_last(), *silver.dedupe_order()])


def stream_latest_listing_state(spark: SparkSession, landing_dir: str, table_root: str,
                                checkpoint: str) -> DataFrame:
    """Each listing's latest observation, kept current from the stream.

    The table keeps the latest observation of each listing and month; the
    latest of these is the listing's state.  A late line never overwrites newer
    state, because the order decides and not the arrival.
    """
    updates = _typed_stream(spark, landing_dir).where(F.col("updated_at").isNotNull())
    table = _kept_current(updates, table_root, checkpoint, lambda lines: latest_observations(lines, ["listing_id", "month"]))
    return latest_observations(table, ["listing_id"]).select(*LATEST_STATE_COLUMNS)


def stream_active_listings_trend(spark: SparkSession, landing_dir: str, table_root: str,
                                 checkpoint: str) -> DataFrame:
    """Monthly distinct listings and distinct active listings, kept current from the stream.

    The table keeps one row per month and listing that says whether it was ever
    available in that month.  Late lines count in their own month whenever they
    arrive.
    """
    def seen(lines: DataFrame) -> DataFrame:
        return lines.groupBy("month", "fact_month", "listing_id").agg(F.bool_or("available").alias("available"))

    lines = _typed_stream(spark, landing_dir).where(F.col("scraped_date").isNotNull()).select(
        "month", F.trunc("scraped_date", "month").alias("fact_month"), "listing_id",
        F.col("has_availability").alias("available"))
    return (_kept_current(lines, table_root, checkpoint, seen).groupBy("fact_month")
            .agg(F.count(F.lit(1)).cast("bigint").alias("listings"),
                 F.count_if("available").cast("bigint").alias("active_listings"))
            .orderBy("fact_month"))
