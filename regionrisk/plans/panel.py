"""Build the clean tables and join them into the region-by-year master panel."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nanvl

from regionrisk.operators.joins import full_outer_join_all
from regionrisk.operators.shape import reorder_columns
from regionrisk.plans import facts, weather
from regionrisk.plans.tables import (
    CODE,
    FLOOD_YEARLY,
    IMPACT_YEARLY,
    MASTER_PANEL,
    REGION_YEAR,
    WASTE_YEARLY,
    WEATHER_MONTHLY,
    YEAR,
)
from regionrisk.runtime import run_concurrently, materialize
from regionrisk.sources.raw import RawTables
from regionrisk.sources.table_files import CsvTable


@dataclass(frozen=True)
class CleanTables:
    """The region dimension and the four sources, each aggregated to its clean-layer grain."""

    regions: DataFrame
    floods: DataFrame
    weather_months: DataFrame
    impact: DataFrame
    waste: DataFrame

    @classmethod
    def from_raw(cls, raw: RawTables) -> Self:
        """Lazily derive the clean tables from the raw tables."""
        return cls(
            raw["region_master"],
            facts.aggregate_flood_totals(raw["flood_counts"]),
            weather.aggregate_monthly(weather.explode_daily(raw["weather_docs"])),
            facts.impact_totals(raw["disaster_reports"]),
            facts.aggregate_waste_totals(raw["waste_amounts"]),
        )

    @property
    def sources(self) -> tuple[DataFrame, ...]:
        """The four fact tables, excluding the region dimension."""
        return self.floods, self.weather_months, self.impact, self.waste

    def in_years(self, first_year: int, last_year: int) -> Self:
        """Filter the fact tables to an inclusive range of years.

        The filter is applied here because Catalyst cannot push it down through the panel's outer join.
        """
        return type(self)(
            self.regions,
            *(
                df.filter(f"{YEAR} BETWEEN {first_year} AND {last_year}")
                for df in self.sources
            ),
        )

    def materialized(self) -> Self:
        """Return a copy with the fact tables materialized, for jobs that use them more than once."""
        actions = [partial(materialize, df) for df in self.sources]
        return type(self)(
            self.regions, *run_concurrently(self.regions.sparkSession, actions)
        )

    def as_published(self) -> dict[CsvTable, DataFrame]:
        """Map each published clean table to its DataFrame, adding the region name and type to the yearly tables."""
        return {
            FLOOD_YEARLY: facts.with_region_names(self.floods, self.regions),
            WEATHER_MONTHLY: self.weather_months,
            IMPACT_YEARLY: facts.with_region_names(self.impact, self.regions),
            WASTE_YEARLY: facts.with_region_names(self.waste, self.regions),
        }


def master_panel(clean_tables: CleanTables, *extra_sources: DataFrame) -> DataFrame:
    """Full outer join the sources into one row per region, year and waste unit.

    A source's columns are null for region-years it does not cover, because missing data does not mean zero floods.
    ``extra_sources`` must have one row per region code and year; their columns come last.
    """
    yearly_dfs = [
        clean_tables.floods,
        weather.aggregate_yearly(clean_tables.weather_months),
        clean_tables.impact,
        *extra_sources,
    ]
    regions = clean_tables.regions.withColumns(
        {axis: nanvl(axis, lit(None)) for axis in ("latitude", "longitude")}
    )
    panel = (
        full_outer_join_all(yearly_dfs, REGION_YEAR)
        .join(clean_tables.waste, REGION_YEAR, "full")
        .join(regions, CODE, "left")
    )
    return reorder_columns(panel, MASTER_PANEL.schema)
