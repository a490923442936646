"""Raw (bronze) tables and the monthly extract scan.

Raw tables hold text exactly as delivered.  The listing extracts are one
row per line of a monthly ``MM_YYYY.csv`` file, tagged with the file name and
the time the file landed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Positional columns of a monthly listing extract, in file order.
LISTING_COLUMNS = [
    "listing_id", "scrape_id", "scraped_date", "host_id", "host_name", "host_since",
    "host_is_superhost", "host_neighbourhood", "listing_neighbourhood", "property_type",
    "room_type", "accommodates", "price", "has_availability", "availability_30",
    "number_of_reviews", "review_scores_rating", "review_scores_accuracy",
    "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
    "review_scores_value",
]

# Only MM_YYYY.csv with a real month (01-12) and a four-digit year is a monthly file.
MONTHLY_FILE_PATTERN = r"^(0[1-9]|1[0-2])_([0-9]{4})\.csv$"

RAW_TABLES = ("listing_extracts", "lga_codes", "lga_suburbs", "census_g01", "census_g02")


@dataclass(frozen=True)
class RawSources:
    """The five raw inputs of the warehouse."""

    listings: DataFrame
    lga_codes: DataFrame
    lga_suburbs: DataFrame
    census_g01: DataFrame
    census_g02: DataFrame


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_sources(spark: SparkSession, root: str) -> RawSources:
    """Open the raw tables stored as ``<root>/<name>.parquet``."""
    return RawSources(*(read_table(spark, root, name) for name in RAW_TABLES))


def file_period(source_file: str = "source_file"):
    """First day of the month named by a monthly file, NULL for any other name."""
    name = F.col(source_file)
    ok = name.rlike(MONTHLY_FILE_PATTERN)
    month = F.regexp_extract(name, MONTHLY_FILE_PATTERN, 1).cast("int")
    year = F.regexp_extract(name, MONTHLY_FILE_PATTERN, 2).cast("int")
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def scan_monthly_extracts(lines: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Keep lines of properly named monthly files and tag them with period and load order.

    ``period`` is the month the file name states; ``file_order`` ranks the
    distinct periods (1 = earliest) by name, not by landing time.  The
    ranking runs over the handful of distinct periods and is joined back, so
    no step ever gathers the lines themselves into one partition.
    """
    tagged = lines.withColumn("period", file_period())
    if exclude:
        tagged = tagged.where(~F.col("source_file").isin(list(exclude)))
    tagged = tagged.where(F.col("period").isNotNull())
    periods = tagged.select("period").distinct()
    ranked = periods.withColumn(
        "file_order", F.dense_rank().over(Window.orderBy("period")).cast("int"))
    # One row per monthly file: bounded by the number of months, never by lines.
    return tagged.join(F.broadcast(ranked), "period").select(
        *LISTING_COLUMNS, "source_file", "landed_at", "period", "file_order")


def register_raw_views(spark: SparkSession, root: str) -> RawSources:
    """Expose the raw tables as temporary views under their own names for ad-hoc SQL."""
    sources = read_sources(spark, root)
    for name, df in zip(RAW_TABLES, (sources.listings, sources.lga_codes, sources.lga_suburbs,
                                     sources.census_g01, sources.census_g02)):
        df.createOrReplaceTempView(name)
    return sources
