"""Reduce the raw flood counts, waste amounts and disaster reports to one row per region and year.

Each source is screened, summed with partial aggregation and only then joined to the regions, so a region with a
third of all raw rows costs no more to shuffle than any other. The same functions serve batches and streams.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, upper

from regionrisk.functions.aggregates import total
from regionrisk.functions.codes import (
    parse_dotted_code,
    is_valid_dotted_code,
    is_valid_text_code,
    parse_text_code,
)
from regionrisk.functions.numbers import finite_or_null
from regionrisk.operators.joins import enrich
from regionrisk.operators.screening import Rules, filter_valid_rows
from regionrisk.plans.tables import (
    CODE,
    EVENTS,
    FLOODS,
    NAME,
    PANEL_KEY,
    REGION_YEAR,
    UNIT,
    WASTE,
    YEAR,
)
from regionrisk.sources.schemas import LOSSES

OPEN_DATA_CODE = "kode_kabupaten_kota"
DOTTED_CODE = "kode_kabupaten"
FLOOD_TYPE = "BANJIR"


def open_data_rules() -> Rules:
    """What a row of an open-data export needs in order to be counted."""
    return {
        "unusable region code": is_valid_text_code(col(OPEN_DATA_CODE)),
        "missing year": isnotnull(YEAR),
    }


def waste_rules() -> Rules:
    """A waste amount also needs its unit."""
    return {**open_data_rules(), "missing unit": isnotnull(UNIT)}


def report_rules() -> Rules:
    """What a flood report needs in order to be counted."""
    return {
        "unusable region code": is_valid_dotted_code(col(DOTTED_CODE)),
        "missing year": isnotnull(YEAR),
    }


def with_normalized_code(export: DataFrame) -> DataFrame:
    """Add the normalised region code to the rows of an open-data export."""
    return export.withColumn(CODE, parse_text_code(col(OPEN_DATA_CODE)))


def with_region_names(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """Put the region's name and type after its code; they are null for an unknown code."""
    return enrich(facts, regions.select(CODE, NAME, "tipe"), CODE)


def aggregate_flood_totals(flood_counts: DataFrame) -> DataFrame:
    """The number of floods per region and year. Instalments and repeated rows all count."""
    return (
        with_normalized_code(filter_valid_rows(flood_counts, open_data_rules()))
        .groupBy(REGION_YEAR)
        .agg(total(FLOODS))
    )


def aggregate_waste_totals(waste_amounts: DataFrame) -> DataFrame:
    """The unconverted amount of waste per region, year and unit text."""
    amounts = with_normalized_code(
        filter_valid_rows(waste_amounts, waste_rules())
    ).withColumn(WASTE, finite_or_null("jumlah_sampah"))
    return amounts.groupBy(PANEL_KEY).agg(total(WASTE))


def filter_flood_type(reports: DataFrame) -> DataFrame:
    """The reports of the flood type, in any letter case. Flash floods and other look-alikes are other types."""
    return reports.filter(upper("jenis_bencana") == FLOOD_TYPE)


def flood_reports(reports: DataFrame) -> DataFrame:
    """The usable flood reports, with their normalised region code."""
    return filter_valid_rows(filter_flood_type(reports), report_rules()).withColumn(
        CODE, parse_dotted_code(col(DOTTED_CODE))
    )


def impact_totals(reports: DataFrame) -> DataFrame:
    """Flood events, casualties and damage per region and year. Reports that share an event count fractions."""
    floods = flood_reports(reports).withColumn(
        EVENTS, finite_or_null("jumlah_kejadian")
    )
    return floods.groupBy(REGION_YEAR).agg(*map(total, (EVENTS, *LOSSES)))
