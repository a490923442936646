"""Building and maintaining a stored warehouse.

Layout under a warehouse folder::

    raw/listing_extracts/load=N/period=.../scrape_month=.../    raw lines, text only
    raw/<reference source>/load=N/      lga_codes, lga_suburbs, census_g01, census_g02
    clean_listings/load=N/scrape_month=.../
    suburb_bridge/load=N/  dim_host/load=N/  dim_property/  dim_neighbourhood/  dim_lga/
    fact_listing_monthly/load=N/fact_month=.../
    manifests/load=N/                   the folders that make up each table after load N

A load writes only what it changes, into folders of its own, tests the result and
then commits its manifest, a single small file.  Readers follow the latest manifest,
so a load that fails, a backfill included, changes nothing that can be read, and every
earlier load stays readable as it was (``StoredWarehouse(spark, path, load=N)``).

``backfill`` builds everything from all monthly files in one pass.  ``bootstrap``
starts a warehouse from the first month, ``apply_month`` adds one month,
``apply_lga_mapping`` takes new lists of LGAs and suburbs, and ``resume`` loads the
months that are still missing, in order.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staystar.functions import parsing as P
from staystar.operators import quality as Q
from staystar.operators.joins import UNKNOWN_MEMBER
from staystar.operators.scd2 import empty_history, scd2_merge, with_version_id
from staystar.plans import marts, silver, star
from staystar.plans.pipeline import WarehouseModel
from staystar.session import existing_table, new_workspace, publish
from staystar.sources.raw import LISTING_COLUMNS, RawSources, file_period, scan_monthly_extracts

log = logging.getLogger("staystar")

RAW_LISTING_COLUMNS = [*LISTING_COLUMNS, "source_file", "landed_at", "period"]
REFERENCE_SOURCES = ("lga_codes", "lga_suburbs", "census_g01", "census_g02")
HISTORY_KEYS = {
    "dim_host": ("host_id", "host_dim_id", silver.HOST_ATTRIBUTES),
    "dim_property": ("property_nk", "property_dim_id", silver.PROPERTY_ATTRIBUTES),
    "dim_neighbourhood": ("neigh_nk", "neighbourhood_dim_id", ["listing_neighbourhood"]),
}
RAW_LISTINGS, CLEAN, FACT = "raw/listing_extracts", "clean_listings", "fact_listing_monthly"
MONTH_OF = {RAW_LISTINGS: "period", CLEAN: "scrape_month", FACT: "fact_month"}  # stored in folders by month
WHOLE, NO_DATE = "", "__HIVE_DEFAULT_PARTITION__"
MANIFEST_SCHEMA = "build int, name string, part string, folder string, schema string, load int"


# ---------------------------------------------------------------- manifests

@dataclass(frozen=True)
class Manifest:
    """The folders of every table after one load: {table: {month or WHOLE: folder}}.

    ``build`` is the load that last built the warehouse anew.
    """

    load: int
    build: int
    folders: dict[str, dict[str, str]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)

    @property
    def periods(self) -> list[dt.date]:
        """The months whose files are loaded."""
        return sorted(dt.date.fromisoformat(p) for p in self.folders.get(RAW_LISTINGS, {}))


def manifests(spark: SparkSession, path: str) -> DataFrame | None:
    return existing_table(spark, f"{path}/manifests", MANIFEST_SCHEMA)


def read_manifest(spark: SparkSession, path: str, load: int | None = None) -> Manifest | None:
    """The manifest of ``load`` or, by default, the latest; None if there is none."""
    found = manifests(spark, path)
    if found is None:
        return None
    if load is None:
        load = found.agg(F.max("load")).first()[0]
    rows = found.where(F.col("load") == F.lit(load)).collect()  # a row per table and month
    if not rows:
        return None
    folders: dict[str, dict[str, str]] = {}
    for r in rows:
        own = folders.setdefault(r.name, {})
        if r.folder is not None:
            own[r.part] = r.folder
    return Manifest(load, rows[0].build, folders, {r.name: r.schema for r in rows})


def _commit(spark: SparkSession, path: str, manifest: Manifest) -> None:
    """Make a load readable.  A table without any month keeps a row for its schema."""
    rows = [(manifest.build, name, part, folder, manifest.schemas[name])
            for name, parts in manifest.folders.items() for part, folder in (parts or {WHOLE: None}).items()]
    (spark.createDataFrame(rows, MANIFEST_SCHEMA.removesuffix(", load int")).coalesce(1)
     .write.mode("overwrite").parquet(f"{path}/manifests/load={manifest.load}"))


def last_committed_load(spark: SparkSession, path: str) -> int:
    manifest = read_manifest(spark, path)
    return manifest.load if manifest else 0


def last_committed_period(spark: SparkSession, path: str) -> dt.date | None:
    manifest = read_manifest(spark, path)
    return max(manifest.periods, default=None) if manifest else None


class _Load:
    """A load in progress: writes tables into folders of its own and keeps the manifest to come."""

    def __init__(self, spark: SparkSession, path: str, before: Manifest | None, anew: bool = False):
        self.spark, self.path = spark, path
        load = last_committed_load(spark, path) + 1
        kept = Manifest(load, load) if anew or before is None else replace(before, load=load)
        self.manifest = replace(kept, folders={k: dict(v) for k, v in kept.folders.items()}, schemas=dict(kept.schemas))

    def write(self, name: str, df: DataFrame, months: list[str] | None = None) -> None:
        """Store ``df`` as the table's new content, or as that of ``months`` (all it holds, by default)."""
        target = f"{name}/load={self.manifest.load}"
        month = MONTH_OF.get(name)
        self.manifest.schemas[name] = df.schema.json()
        if month is None:
            df.write.mode("overwrite").parquet(f"{self.path}/{target}")
            self.manifest.folders[name] = {WHOLE: target}
            return
        (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*([month, "scrape_month"] if name == RAW_LISTINGS else [month])).parquet(f"{self.path}/{target}"))
        written = existing_table(self.spark, f"{self.path}/{target}", df.schema)
        found = [_part(r[0]) for r in written.select(month).distinct().collect()]
        parts = {} if months is None else {k: v for k, v in self.manifest.folders.get(name, {}).items() if k not in months}
        self.manifest.folders[name] = parts | {p: f"{target}/{month}={p}" for p in found}

    def commit(self) -> StoredWarehouse:
        _commit(self.spark, self.path, self.manifest)
        return StoredWarehouse(self.spark, self.path, self.manifest.load)


def _part(month: dt.date | None) -> str:
    return NO_DATE if month is None else month.isoformat()


def _text_only(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw tables keep every data column as text."""
    return df.select(*[F.col(c) if c in keep else F.col(c).cast("string").alias(c) for c in df.columns])


class StoredWarehouse(WarehouseModel):
    """A warehouse model whose tables are read from a warehouse folder, as of its latest or a given load."""

    def __init__(self, spark: SparkSession, path: str, load: int | None = None, manifest: Manifest | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.manifest = manifest or read_manifest(spark, self.path, load)
        if self.manifest is None:
            raise ValueError(f"{path} holds no committed load" + (f" {load}" if load else ""))
        self.load = self.manifest.load
        super().__init__(RawSources(self.table(RAW_LISTINGS), *(self.table(f"raw/{s}") for s in REFERENCE_SOURCES)))

    def table(self, name: str) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(self.manifest.schemas[name]))
        folders = [f"{self.path}/{f}" for f in self.manifest.folders[name].values()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", f"{self.path}/{name}").parquet(*folders)
                .select(*schema.names))

    @cached_property
    def lines(self) -> DataFrame:
        return scan_monthly_extracts(self.sources.listings.drop("period", "scrape_month"))

    @cached_property
    def clean_by_month(self) -> DataFrame:
        """Clean listings with ``scrape_month``, by which they are stored."""
        return self.table(CLEAN)

    @cached_property
    def clean(self) -> DataFrame:
        return self.clean_by_month.select(*silver.CLEAN_COLUMNS)

    @cached_property
    def bridge(self) -> DataFrame:
        return self.table("suburb_bridge")

    @cached_property
    def dims(self) -> star.Dimensions:
        return star.Dimensions(host=self.table("dim_host"), property=self.table("dim_property"),
                               neighbourhood=self.table("dim_neighbourhood"), lga=self.table("dim_lga"))

    @cached_property
    def fact(self) -> DataFrame:
        return self.table(FACT).select(*star.FACT_COLUMNS)

    def register_views(self) -> None:
        """Publish marts (and the star) as temporary views for ad-hoc SQL."""
        for name in ("clean", "bridge", "fact", "mart_listing_neighbourhood", "mart_property_type",
                     "mart_host_neighbourhood"):
            getattr(self, name).createOrReplaceTempView(
                {"clean": "clean_listings", "bridge": "suburb_bridge", "fact": "fact_listing_monthly"}.get(name, name))
        for name, df in (("dim_host", self.dims.host), ("dim_property", self.dims.property),
                         ("dim_neighbourhood", self.dims.neighbourhood), ("dim_lga", self.dims.lga)):
            df.createOrReplaceTempView(name)


# ---------------------------------------------------------------- quality

def _keys_tested(wh: WarehouseModel) -> list[tuple[DataFrame, str, str]]:
    """(relation, its name, key) for every key that must be filled and unique."""
    d = wh.dims
    return [(silver.current_hosts(wh.clean), "current_hosts", "host_id"), (wh.current_lgas, "current_lgas", "lga_code"),
            (d.host, "dim_host", "host_dim_id"), (d.property, "dim_property", "property_dim_id"),
            (d.neighbourhood, "dim_neighbourhood", "neighbourhood_dim_id"), (d.lga, "dim_lga", "lga_dim_id"),
            (wh.census_population, "census_population", "lga_code"), (wh.census_medians, "census_medians", "lga_code")]


def quality_checks(wh: WarehouseModel) -> list[Q.Check]:
    """The declared data tests of a built warehouse other than those for NULLs and for keys."""
    d, fact = wh.dims, wh.fact
    repeated = Q.duplicate_values(wh.bridge, "suburb_bridge", Q.composite_key("lga_code", "suburb_name"))
    checks = [Q.Check("suburb_bridge", "unique:lga_code-suburb_name", Q.count_rows(repeated))]
    for col, parent, field, exempt in (("neighbourhood_dim_id", d.neighbourhood, "neighbourhood_dim_id", [UNKNOWN_MEMBER]),
                                       ("property_dim_id", d.property, "property_dim_id", [UNKNOWN_MEMBER]),
                                       ("host_dim_id", d.host, "host_dim_id", [UNKNOWN_MEMBER]),
                                       ("listing_lga_dim_id", d.lga, "lga_dim_id", []),
                                       ("host_lga_dim_id", d.lga, "lga_dim_id", [UNKNOWN_MEMBER])):
        orphans = Q.orphan_keys(fact, col, parent, field, exempt)
        checks.append(Q.Check("fact_listing_monthly", f"relationships:{col}",
                              orphans.agg(F.coalesce(F.sum("orphan_rows"), F.lit(0)).alias("failures"))))
    for rel, df, col in (("fact_listing_monthly", fact, "active_flag"), ("dim_host", d.host, "host_is_superhost")):
        bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin([True, False]))
        checks.append(Q.Check(rel, f"accepted_values:{col}",
                              bad.select(col).distinct().agg(F.count(F.lit(1)).alias("failures"))))
    return checks


def quality_report(wh: WarehouseModel) -> DataFrame:
    """All 35 declared data tests as (relation, check, failures, passed).

    A key's two tests share one pass over its relation.
    """
    nulls = reduce(DataFrame.unionByName, _nulls_tested(wh)).select(
        "relation", F.concat(F.lit("not_null:"), "column_name").alias("check"), F.col("null_rows").alias("failures"))
    keys = reduce(DataFrame.unionByName, [Q.key_tests(*tested) for tested in _keys_tested(wh)])
    return Q.report(quality_checks(wh)).unionByName(
        nulls.unionByName(keys).withColumn("passed", F.col("failures") == 0))


def run_quality_gate(wh: WarehouseModel, context: str, on_failure: str = "raise") -> list:
    """Run the report; ``on_failure`` 'raise' stops the build, 'warn' logs the failures, 'skip' runs nothing."""
    if on_failure == "skip":
        return []
    rows = quality_report(wh).collect()
    try:
        Q.enforce(rows, context)
    except Q.QualityError as err:
        if on_failure == "raise":
            raise
        log.warning("%s", err)
    return rows


def _null_groups(rows: DataFrame, relation: str, keys: list[str], untested: tuple[str, ...] = ()) -> list[DataFrame]:
    """NULLs in the keys of a mart, which has a row for each distinct ``keys`` of ``rows``.

    Only groups with a NULL are formed: each condition reaches the table that holds its column.
    """
    return [Q.null_counts(rows.where(F.col(k).isNull()).select(*keys).distinct(), relation, [k])
            for k in keys if k not in untested]


def _nulls_tested(wh: WarehouseModel) -> list[DataFrame]:
    """NULL counts of the declared not-null columns other than unique keys."""
    return [
        Q.null_counts(wh.clean, "clean_listings", ["listing_id", "updated_at"]),
        Q.null_counts(wh.fact, "fact_listing_monthly", ["listing_id", "fact_month"]),
        *_null_groups(marts.neighbourhood_rows(wh.fact, wh.dims), "mart_listing_neighbourhood",
                      ["listing_neighbourhood", "month_year"]),
        # Capacity is a key of this mart, too, but may be NULL.
        *_null_groups(marts.property_type_rows(wh.fact, wh.dims), "mart_property_type",
                      ["property_type", "room_type", "accommodates", "month_year"], untested=("accommodates",)),
        *_null_groups(marts.host_lga_rows(wh.fact, wh.dims), "mart_host_neighbourhood",
                      ["host_neighbourhood_lga", "month_year"]),
    ]


def not_null_violations(wh: WarehouseModel) -> DataFrame:
    keys = [Q.null_counts(df, relation, [key]) for df, relation, key in _keys_tested(wh)]
    return reduce(DataFrame.unionByName, [*_nulls_tested(wh), *keys]).select(
        "relation", "column_name", F.col("null_rows").cast("bigint"))


def unique_violations(wh: WarehouseModel) -> DataFrame:
    d = wh.dims
    parts = [
        Q.duplicate_values(silver.current_hosts(wh.clean), "current_hosts", "host_id"),
        Q.duplicate_values(wh.current_lgas, "current_lgas", "lga_code"),
        Q.duplicate_values(wh.bridge, "suburb_bridge", Q.composite_key("lga_code", "suburb_name")),
        Q.duplicate_values(d.host, "dim_host", "host_dim_id"),
        Q.duplicate_values(d.property, "dim_property", "property_dim_id"),
        Q.duplicate_values(d.neighbourhood, "dim_neighbourhood", "neighbourhood_dim_id"),
        Q.duplicate_values(d.lga, "dim_lga", "lga_dim_id"),
        Q.duplicate_values(wh.census_population, "census_population", "lga_code"),
        Q.duplicate_values(wh.census_medians, "census_medians", "lga_code"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_key_violations(wh: WarehouseModel) -> DataFrame:
    d, f = wh.dims, wh.fact
    return (Q.orphan_keys(f, "neighbourhood_dim_id", d.neighbourhood, "neighbourhood_dim_id", [UNKNOWN_MEMBER])
            .unionByName(Q.orphan_keys(f, "property_dim_id", d.property, "property_dim_id", [UNKNOWN_MEMBER]))
            .unionByName(Q.orphan_keys(f, "host_dim_id", d.host, "host_dim_id", [UNKNOWN_MEMBER]))
            .unionByName(Q.orphan_keys(f, "host_lga_dim_id", d.lga, "lga_dim_id", [UNKNOWN_MEMBER]))
            .unionByName(Q.orphan_keys(f, "listing_lga_dim_id", d.lga, "lga_dim_id", [])))


def accepted_value_violations(wh: WarehouseModel) -> DataFrame:
    return (Q.bad_values(wh.fact, "fact_listing_monthly", "active_flag", [True, False])
            .unionByName(Q.bad_values(wh.dims.host, "dim_host", "host_is_superhost", [True, False])))


def output_row_counts(wh: WarehouseModel) -> DataFrame:
    return Q.row_count_report({
        "raw_listings": wh.lines, "clean_listings": wh.clean, "dim_host": wh.dims.host,
        "dim_property": wh.dims.property, "dim_neighbourhood": wh.dims.neighbourhood,
        "dim_lga": wh.dims.lga, "fact_listing_monthly": wh.fact,
        "mart_host_neighbourhood": wh.mart_host_neighbourhood,
    })


DEFAULT_MINIMUMS = {"raw_listings": 1, "fact_listing_monthly": 1, "mart_host_neighbourhood": 1}


def min_rows_gate(wh: WarehouseModel, minimums: dict[str, int] | None = None) -> DataFrame:
    """Row counts against minimums; raises when a relation is below its minimum."""
    gate = Q.min_rows_gate(output_row_counts(wh), minimums or DEFAULT_MINIMUMS)
    rows = gate.collect()
    low = [f"{r['relation']} has {r['row_count']} rows, needs {r['minimum']}" for r in rows if not r["ok"]]
    if low:
        raise Q.QualityError("; ".join(low))
    return gate


# ---------------------------------------------------------------- one-pass build

def _with_scrape_month(df: DataFrame, date: str = "scraped_date", typed: bool = False) -> DataFrame:
    day = F.col(date) if typed else P.parse_mixed_date(date)
    return df.withColumn("scrape_month", F.trunc(day, "month"))


def _raw_lines(tagged: DataFrame) -> DataFrame:
    return _with_scrape_month(tagged.select(*RAW_LISTING_COLUMNS))


def _write_references(load: _Load, sources: RawSources, names: tuple[str, ...] = REFERENCE_SOURCES) -> None:
    for name in names:
        load.write(f"raw/{name}", _text_only(getattr(sources, name)))


def backfill(spark: SparkSession, sources: RawSources, path: str,
             on_quality_failure: str = "raise") -> StoredWarehouse:
    """Build the whole warehouse from all monthly files in one pass.

    Histories come from the one-pass history build, which equals loading
    the months one by one.  Marts stay views over the written star.
    ``on_quality_failure`` is "raise", "warn" or "skip".
    """
    path = path.rstrip("/")
    load = _Load(spark, path, None, anew=True)
    load.write(RAW_LISTINGS, _raw_lines(scan_monthly_extracts(sources.listings)))
    _write_references(load, sources)
    stored = StoredWarehouse(spark, path, manifest=load.manifest)
    # The ranked observations are written once; clean listings and histories start from them.
    model = WarehouseModel(stored.sources, lines=stored.lines, workspace=new_workspace(spark, "backfill"))
    load.write(CLEAN, _with_scrape_month(model.clean, typed=True))
    load.write("suburb_bridge", model.bridge)
    for name, dim in (("dim_host", model.dims.host), ("dim_property", model.dims.property),
                      ("dim_neighbourhood", model.dims.neighbourhood), ("dim_lga", model.dims.lga)):
        load.write(name, dim)
    stored = StoredWarehouse(spark, path, manifest=load.manifest)
    load.write(FACT, star.fact_listing_monthly(stored.clean, stored.bridge, stored.dims))
    run_quality_gate(StoredWarehouse(spark, path, manifest=load.manifest), "backfill", on_quality_failure)
    wh = load.commit()
    wh.register_views()
    return wh


# ---------------------------------------------------------------- month by month

def bootstrap(spark: SparkSession, sources: RawSources, path: str,
              on_quality_failure: str = "raise") -> DataFrame:
    """Start a fresh warehouse from the earliest monthly file and the reference sources.

    Every raw table is replaced, never appended, so a rerun gives the same
    warehouse.  Returns (raw_table, row_count) for the five raw tables.
    """
    path = path.rstrip("/")
    lines = scan_monthly_extracts(latest_file_loads(sources.listings))
    first = lines.agg(F.min("period")).first()[0]
    load = _Load(spark, path, None, anew=True)
    _write_references(load, sources)
    wh = _load_month(load, lines.where(F.col("period") == F.lit(first)), first, None, on_quality_failure)
    counts = {"listing_extracts": wh.sources.listings, **{s: getattr(wh.sources, s) for s in REFERENCE_SOURCES}}
    out = None
    for name, df in counts.items():
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("raw_table"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def _landed_periods(spark: SparkSession, path: str, build: int) -> list[dt.date]:
    """Months whose raw lines were written since load ``build``, whether the load completed or not."""
    found = existing_table(spark, f"{path}/{RAW_LISTINGS}", "listing_id string, load int, period date, scrape_month date")
    return [] if found is None else sorted(
        r[0] for r in found.where(F.col("load") >= F.lit(build)).select("period").distinct().collect())


def apply_month(spark: SparkSession, path: str, new_lines: DataFrame, on_quality_failure: str = "raise",
                references: RawSources | None = None) -> StoredWarehouse:
    """Apply one monthly file's lines to a warehouse built through the previous file.

    ``new_lines`` are raw lines of one monthly file (with ``source_file``).
    They replace the file's earlier lines, so retrying a file changes nothing.
    ``references`` brings newer reference lists; LGAs and suburbs that they add
    resolve from this load on (``apply_lga_mapping`` corrects all months).  A file
    older than the last loaded one is refused, and so is one that follows a month
    whose load was begun but failed.
    """
    path = path.rstrip("/")
    tagged = scan_monthly_extracts(new_lines)
    periods = [r[0] for r in tagged.select("period").distinct().collect()]
    if len(periods) != 1:
        raise ValueError(f"apply_month takes the lines of one monthly file, got periods {periods}")
    period, current = periods[0], read_manifest(spark, path)
    if current is None:
        raise ValueError(f"{path} holds no warehouse; start one with bootstrap or backfill")
    if period < max(current.periods):
        raise ValueError(f"month {period} is older than the last applied month {max(current.periods)}")
    if open_ := [p for p in _landed_periods(spark, path, current.build) if p < period and p not in current.periods]:
        raise ValueError(f"month {period} has to wait: the load of {open_[0]} didn't complete")
    base = current if period not in current.periods else _manifest_before(spark, path, current, period)
    load = _Load(spark, path, current)
    if references is not None:
        _write_references(load, references)
    return _load_month(load, tagged, period, base, on_quality_failure)


def _manifest_before(spark: SparkSession, path: str, current: Manifest, period: dt.date) -> Manifest | None:
    """The latest manifest of the same build without ``period``, from which its histories start again."""
    raw = manifests(spark, path).where((F.col("name") == RAW_LISTINGS) & (F.col("build") == F.lit(current.build)))
    last = raw.groupBy("load").agg(F.max("part").alias("last")).where(F.col("last") < F.lit(period.isoformat()))
    load = last.agg(F.max("load")).first()[0]
    if load is None and len(current.periods) > 1:
        raise ValueError(f"month {period} was built in one pass with the months before; run backfill again")
    return read_manifest(spark, path, load) if load else None


def _load_month(load: _Load, lines: DataFrame, period: dt.date, base: Manifest | None,
                on_quality_failure: str) -> StoredWarehouse:
    """Write what one month's lines change, test it, and commit.

    Only the scrape months that the new or the replaced lines reach are cleaned
    again.  Histories advance by one merge from those of ``base``.  A new line can
    open or close a dimension version at its own scrape date, which changes lookups of
    every later row, so the fact is rebuilt from the first such month on.
    """
    spark, path, before = load.spark, load.path, dict(load.manifest.folders)
    replaced = None
    if _part(period) in before.get(RAW_LISTINGS, {}):
        replaced = StoredWarehouse(spark, path, manifest=load.manifest).table(RAW_LISTINGS).where(F.col("period") == F.lit(period))
    load.write(RAW_LISTINGS, _raw_lines(lines), [_part(period)])
    raw = StoredWarehouse(spark, path, manifest=load.manifest)
    reached = raw.table(RAW_LISTINGS).where(F.col("period") == F.lit(period)).select("scrape_month")
    if replaced is not None:
        reached = reached.unionByName(replaced.select("scrape_month"))
    months = [r[0] for r in reached.distinct().collect()]
    dated = [m for m in months if m is not None]
    touched = F.col("scrape_month").isin(dated) | (F.col("scrape_month").isNull() if None in months else F.lit(False))
    clean = silver.clean_listings(silver.typed_lines(raw.table(RAW_LISTINGS).where(touched)))
    load.write(CLEAN, _with_scrape_month(clean, typed=True), [_part(m) for m in months])
    load.write("suburb_bridge", silver.suburb_bridge(raw.sources.lga_codes, raw.sources.lga_suburbs))
    wh = StoredWarehouse(spark, path, manifest=load.manifest)
    # A key's latest row lies in these months, or the load has nothing newer for it.
    latest = wh.clean_by_month.where(touched)
    current = {"dim_host": silver.current_hosts(latest), "dim_property": silver.current_properties(latest),
               "dim_neighbourhood": silver.current_neighbourhoods(latest)}
    earlier = StoredWarehouse(spark, path, manifest=base) if base else None
    for name, (key, id_name, attrs) in HISTORY_KEYS.items():
        history = earlier.table(name).drop(id_name) if earlier else empty_history(current[name], key, attrs)
        load.write(name, with_version_id(scd2_merge(history, current[name], key, attrs), key, id_name))
    lgas = star.dim_lga(silver.current_lgas(wh.bridge))
    if "dim_lga" in before:  # known LGAs keep their version, new ones join
        known = wh.table("dim_lga")
        lgas = known.unionByName(lgas.join(known.select("lga_code").distinct(), "lga_code", "left_anti").select(*known.columns))
    load.write("dim_lga", lgas)
    _write_fact(load, min(dated) if dated else None)
    run_quality_gate(StoredWarehouse(spark, path, manifest=load.manifest), f"load of {period:%m_%Y}.csv", on_quality_failure)
    return load.commit()


def _write_fact(load: _Load, first: dt.date | None) -> None:
    """Rebuild the fact months from ``first`` on; a scrape month is a fact month, so no other is read."""
    wh = StoredWarehouse(load.spark, load.path, manifest=load.manifest)
    rows = wh.clean_by_month.where(F.col("scrape_month") >= F.lit(first)).select(*silver.CLEAN_COLUMNS)
    held = load.manifest.folders.get(FACT, {})
    load.write(FACT, star.fact_listing_monthly(rows, wh.bridge, wh.dims), [m for m in held if first and m >= _part(first)])


def resume(spark: SparkSession, path: str, listings: DataFrame,
           on_quality_failure: str = "raise") -> StoredWarehouse:
    """Apply every monthly file that isn't loaded yet, in name order, a failed one included."""
    latest = latest_file_loads(listings)
    loaded = read_manifest(spark, path.rstrip("/")).periods
    pending = sorted(r[0] for r in latest.select(file_period().alias("period")).distinct().collect()
                     if r[0] is not None and r[0] not in loaded)
    for period in pending:
        apply_month(spark, path, latest.where(F.col("source_file") == F.lit(f"{period:%m_%Y}.csv")), on_quality_failure)
    return StoredWarehouse(spark, path)


def latest_file_loads(listings: DataFrame) -> DataFrame:
    """Lines of the latest load of each file: a reloaded file replaces its earlier load.

    The landing times are one row per file, so they go to the lines: joined by
    shuffling, all lines of a file would meet in one task.
    """
    last = listings.groupBy("source_file").agg(F.max("landed_at").alias("_last"))
    return (listings.join(F.broadcast(last), "source_file")
            .where(F.col("landed_at") == F.col("_last")).drop("_last")
            .select(*listings.columns))


def sequential_build(spark: SparkSession, sources: RawSources, path: str,
                     on_quality_failure: str = "raise") -> StoredWarehouse:
    """Bootstrap from the first month, then apply each later month in name order."""
    bootstrap(spark, sources, path, on_quality_failure)
    return resume(spark, path, sources.listings, on_quality_failure)


# ---------------------------------------------------------------- changed LGA lists

def _places(bridge: DataFrame) -> DataFrame:
    """(place, code, by_name): every name that resolves to an LGA code, as the fact looks it up."""
    names, suburbs = star.lga_lookups(bridge, silver.current_lgas(bridge))
    return names.toDF("place", "code").withColumn("by_name", F.lit(True)).unionByName(
        suburbs.toDF("place", "code").withColumn("by_name", F.lit(False)))


def apply_lga_mapping(spark: SparkSession, path: str, lga_codes: DataFrame, lga_suburbs: DataFrame,
                      on_quality_failure: str = "raise") -> StoredWarehouse:
    """Replace the lists of LGAs and suburbs and correct every month that they change.

    In the LGA history a new code opens a version at the fixed 1900 time, a vanished
    code's version is closed now, one that returns is opened again, and the others stay
    as they are.  Only fact months with a listing or host in a place that resolves
    differently are rebuilt.  Raw listings, clean listings and the other histories stay.
    """
    path = path.rstrip("/")
    before = StoredWarehouse(spark, path)
    load = _Load(spark, path, before.manifest)
    for name, df in (("lga_codes", lga_codes), ("lga_suburbs", lga_suburbs)):
        load.write(f"raw/{name}", _text_only(df))
    load.write("suburb_bridge", silver.suburb_bridge(lga_codes, lga_suburbs))
    bridge = StoredWarehouse(spark, path, manifest=load.manifest).bridge

    known, new = before.dims.lga, star.dim_lga(silver.current_lgas(bridge))
    present = new.select("lga_code", F.lit(True).alias("present")).distinct()
    now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    kept = known.join(present, "lga_code", "left").withColumn(
        "valid_to", F.when(F.col("present").isNull(), F.coalesce("valid_to", now)))
    joined = new.join(known.select("lga_code").distinct(), "lga_code", "left_anti")
    load.write("dim_lga", kept.select(*known.columns).unionByName(joined.select(*known.columns)))

    old, changed = _places(before.bridge), _places(bridge)
    moved = old.exceptAll(changed).unionByName(changed.exceptAll(old)).select("place").distinct()
    seen = before.clean_by_month.where("scrape_month is not null")
    where = seen.select("scrape_month", F.explode(F.array(P.normalize_name("listing_neighbourhood"),
                                                          P.normalize_name("host_neighbourhood"))).alias("place")).distinct()
    months = [r[0] for r in where.join(moved, "place", "left_semi").select("scrape_month").distinct().collect()]
    if months:
        wh = StoredWarehouse(spark, path, manifest=load.manifest)
        rows = wh.clean_by_month.where(F.col("scrape_month").isin(months)).select(*silver.CLEAN_COLUMNS)
        load.write(FACT, star.fact_listing_monthly(rows, wh.bridge, wh.dims), [_part(m) for m in months])
    run_quality_gate(StoredWarehouse(spark, path, manifest=load.manifest), "new LGA lists", on_quality_failure)
    return load.commit()


def mapping_effect(before: StoredWarehouse, after: StoredWarehouse) -> DataFrame:
    """Listing-months and revenue per listing LGA code under the lists of two loads.

    A listing-month counts once under each of its codes, and under '-1' without one.
    """
    def located(wh: StoredWarehouse, name: str) -> DataFrame:
        rows = star.resolve_listing_lgas(wh.rollup, wh.bridge, wh.current_lgas).select(
            "listing_id", "fact_month", F.coalesce("listing_lga_code", F.lit(UNKNOWN_MEMBER)).alias("lga_code"), "revenue_active")
        return rows.distinct().groupBy("lga_code").agg(F.count("*").alias(f"listing_months_{name}"),
                                                       F.sum("revenue_active").cast("decimal(22,2)").alias(f"revenue_{name}"))

    columns = [f"{measure}_{side}" for measure in ("listing_months", "revenue") for side in ("before", "after")]
    both = located(before, "before").join(located(after, "after"), "lga_code", "full_outer")
    return both.select("lga_code", *[F.coalesce(c, F.lit(0)).cast("decimal(22,2)" if "revenue" in c else "bigint").alias(c)
                                     for c in columns])


def loads_compared(spark: SparkSession, path: str) -> DataFrame:
    """Each load's figures per month, as readers saw them then, and how they differ from the load before.

    One row per load of the current build and fact month: ``as_of`` is the last month
    loaded, ``revision`` the change of revenue, null in a month's first load.
    """
    current = read_manifest(spark, path.rstrip("/"))
    loads = sorted(r[0] for r in manifests(spark, path.rstrip("/")).where(F.col("build") == F.lit(current.build))
                   .select("load").distinct().collect())
    figures = None
    for number in loads:
        wh = StoredWarehouse(spark, path, number)
        per_listing = wh.fact.groupBy("fact_month", "listing_id").agg(
            F.bool_or("active_flag").alias("active"), F.sum("revenue_active").alias("revenue"))
        rows = per_listing.groupBy("fact_month").agg(
            F.count_if("active").alias("active_listings"), F.sum("revenue").cast("decimal(22,2)").alias("estimated_revenue"))
        rows = rows.select(F.lit(number).alias("load"), F.lit(max(wh.manifest.periods)).alias("as_of"), "*")
        figures = rows if figures is None else figures.unionByName(rows)
    before = Window.partitionBy("fact_month").orderBy("load")
    return figures.withColumn("revision", (F.col("estimated_revenue") - F.lag("estimated_revenue").over(before))
                              .cast("decimal(22,2)")).select("as_of", "fact_month", "active_listings", "estimated_revenue", "revision")
