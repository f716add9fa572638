"""Column names, schemas and table definitions shared by the jobs that use an output directory."""

from regionrisk.sources.schemas import LOSSES, RAW_TABLES
from regionrisk.sources.table_files import CsvTable

CODE = "kode_kemendagri"
NAME = "nama_clean"
YEAR = "tahun"
MONTH = "bulan"
DAY = "tanggal"
UNIT = "satuan"
FLOODS = "jumlah_banjir"
EVENTS = "jumlah_kejadian_bnpb"
RAINFALL = "total_hujan_tahunan_mm"
WASTE = "jumlah_sampah_tahunan"
ANNUAL_WASTE = "jumlah_sampah_ton_per_tahun"
FLOOD_BAND = "kategori_intensitas_banjir"
SCORE = "skor_kerentanan"
TIER = "cluster_label"

REGION_YEAR = [CODE, YEAR]
# The key includes the unit because a region-year with waste reported in two units has two panel rows.
PANEL_KEY = [CODE, YEAR, UNIT]

# Measure columns of the monthly and yearly weather tables.
WEATHER_MEASURES = {
    "precipitation_sum_mm": "double",
    "rain_sum_mm": "double",
    "precipitation_hours_total": "double",
    "rainy_days": "bigint",
    "heavy_rain_days_50mm": "bigint",
    "max_daily_precipitation_mm": "double",
    "wind_gusts_10m_max_kmh": "double",
    "et0_fao_evapotranspiration_mm_avg": "double",
    "soil_moisture_0_to_7cm_avg": "double",
    "rain_intensity_mm_per_hour_avg": "double",
}
IMPACT_MEASURES = {EVENTS: "double", **dict.fromkeys(LOSSES, "bigint")}

# Maps master panel columns to their analyst-facing names.
ANALYSIS_NAMES = {
    "latitude": "lat",
    "longitude": "lon",
    "precipitation_sum_mm": "total_hujan_tahunan_mm",
    "max_daily_precipitation_mm": "max_hujan_harian_mm",
    "heavy_rain_days_50mm": "total_hari_hujan_ekstrem",
    "soil_moisture_0_to_7cm_avg": "avg_kelembaban_tanah",
    "meninggal": "korban_meninggal",
    "hilang": "korban_hilang",
    "luka_sakit": "korban_luka",
    "menderita_mengungsi": "pengungsi",
    "rumah_rusak_berat": "rusak_berat",
    "rumah_rusak_sedang": "rusak_sedang",
    "rumah_rusak_ringan": "rusak_ringan",
}

# Input features of the vulnerability model.
FEATURES = (
    "jumlah_banjir",
    "jumlah_kejadian_bnpb",
    "rasio_banjir_per_hujan",
    "total_hujan_tahunan_mm",
    "rainy_days",
    "total_hari_hujan_ekstrem",
    "max_hujan_harian_mm",
    "rain_intensity_mm_per_hour_avg",
    "avg_kelembaban_tanah",
    "et0_fao_evapotranspiration_mm_avg",
    "jumlah_sampah_ton_per_tahun",
)

_YEARLY_FACT_SCHEMA = {CODE: "string", NAME: "string", "tipe": "string", YEAR: "int"}
_BASE_PANEL_SCHEMA = {
    **RAW_TABLES["region_master"],
    YEAR: "int",
    FLOODS: "bigint",
    **WEATHER_MEASURES,
    **IMPACT_MEASURES,
    UNIT: "string",
}
FEATURE_PANEL_SCHEMA = {
    **{
        ANALYSIS_NAMES.get(name, name): dtype
        for name, dtype in _BASE_PANEL_SCHEMA.items()
    },
    "is_sampah_missing": "boolean",
    "rasio_banjir_per_hujan": "double",
    "kategori_hujan": "string",
    "rank_banjir_di_wilayah": "int",
    "total_terdampak": "bigint",
    WASTE: "double",
    ANNUAL_WASTE: "double",
    "is_banjir": "int",
    FLOOD_BAND: "string",
}
MODEL_INPUT_SCHEMA = {
    name: FEATURE_PANEL_SCHEMA[name]
    for name in (CODE, NAME, YEAR, "lat", "lon", UNIT, *FEATURES)
}

FLOOD_YEARLY = CsvTable(
    "clean/banjir_tahunan", {**_YEARLY_FACT_SCHEMA, FLOODS: "bigint"}, REGION_YEAR
)
WEATHER_MONTHLY = CsvTable(
    "clean/cuaca_bulanan",
    {CODE: "string", NAME: "string", YEAR: "int", MONTH: "int", **WEATHER_MEASURES},
    [CODE, YEAR, MONTH, NAME],
)
IMPACT_YEARLY = CsvTable(
    "clean/dampak_clean", {**_YEARLY_FACT_SCHEMA, **IMPACT_MEASURES}, REGION_YEAR
)
WASTE_YEARLY = CsvTable(
    "clean/sampah_tahunan",
    {**_YEARLY_FACT_SCHEMA, UNIT: "string", WASTE: "double"},
    PANEL_KEY,
)
CLEAN_TABLES = (FLOOD_YEARLY, WEATHER_MONTHLY, IMPACT_YEARLY, WASTE_YEARLY)

MASTER_PANEL = CsvTable(
    "clean/master_merged", {**_BASE_PANEL_SCHEMA, WASTE: "double"}, PANEL_KEY
)
FEATURE_PANEL = CsvTable("clean/feature_panel", FEATURE_PANEL_SCHEMA, PANEL_KEY)
DASHBOARD_PANEL = CsvTable("dashboard/feature_panel", FEATURE_PANEL_SCHEMA, PANEL_KEY)
YEARLY_TIERS = CsvTable(
    "tiers/yearly",
    {
        **MODEL_INPUT_SCHEMA,
        "cluster_id_raw": "int",
        SCORE: "double",
        TIER: "string",
        "cluster_color": "string",
    },
    PANEL_KEY,
)
