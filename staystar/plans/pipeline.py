"""The warehouse model graph, built from the raw sources on demand.

``WarehouseModel`` wires the layers together; each attribute is computed
on first use.  Without a workspace every attribute is a lazy DataFrame, so
one query plan holds the whole lineage.  With a workspace (a folder under
the shared checkpoint folder) the relations with many consumers - ranked
observations, the four dimensions and the fact - are written there once
as Parquet and read back, which cuts lineage and lets each consumer read
only its columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from staystar.plans import marts, silver, star
from staystar.session import publish
from staystar.sources.raw import RawSources, scan_monthly_extracts


class WarehouseModel:
    def __init__(self, sources: RawSources, lines: DataFrame | None = None, workspace: str | None = None):
        self.sources = sources
        self._lines = lines
        self.workspace = workspace

    @cached_property
    def lines(self) -> DataFrame:
        """Lines of properly named monthly files with ``period`` and ``file_order``."""
        return self._lines if self._lines is not None else scan_monthly_extracts(self.sources.listings)

    @cached_property
    def typed(self) -> DataFrame:
        return silver.typed_lines(self.lines)

    @cached_property
    def ranked(self) -> DataFrame:
        """Ranked observations; written once to the workspace when there is one.

        Clean listings and the three histories all start from them, and
        each reads only the columns it needs from the written table instead
        of scanning and parsing the raw lines again.
        """
        return self._written(silver.ranked_observations(self.typed), "ranked_observations")

    @cached_property
    def clean(self) -> DataFrame:
        return silver.clean_from_ranked(self.ranked)

    @cached_property
    def bridge(self) -> DataFrame:
        return silver.suburb_bridge(self.sources.lga_codes, self.sources.lga_suburbs)

    @cached_property
    def current_lgas(self) -> DataFrame:
        return silver.current_lgas(self.bridge)

    def _written(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """``df`` itself, or its written copy when the model has a workspace."""
        if self.workspace is None:
            return df
        return publish(df, f"{self.workspace}/{name}", partition_by)

    @cached_property
    def dims(self) -> star.Dimensions:
        d = star.build_dimensions(self.ranked, self.bridge)
        return star.Dimensions(host=self._written(d.host, "dim_host"),
                               property=self._written(d.property, "dim_property"),
                               neighbourhood=self._written(d.neighbourhood, "dim_neighbourhood"),
                               lga=self._written(d.lga, "dim_lga"))

    @cached_property
    def rollup(self) -> DataFrame:
        return star.listing_monthly_rollup(self.clean)

    @cached_property
    def fact(self) -> DataFrame:
        fact = star.fact_listing_monthly(self.clean, self.bridge, self.dims)
        return self._written(fact, "fact_listing_monthly", ["fact_month"]).select(*star.FACT_COLUMNS)

    @cached_property
    def mart_listing_neighbourhood(self) -> DataFrame:
        return marts.mart_listing_neighbourhood(self.fact, self.dims)

    @cached_property
    def mart_property_type(self) -> DataFrame:
        return marts.mart_property_type(self.fact, self.dims)

    @cached_property
    def mart_host_neighbourhood(self) -> DataFrame:
        return marts.mart_host_neighbourhood(self.fact, self.dims)

    @cached_property
    def census_population(self) -> DataFrame:
        return silver.census_population(self.sources.census_g01)

    @cached_property
    def census_medians(self) -> DataFrame:
        return silver.census_medians(self.sources.census_g02)
