"""Declared schemas of the raw tables. Column names follow the Indonesian sources, in lowercase."""

from regionrisk.functions.sql_text import Schema

# Variables requested from the weather API: five daily and one hourly.
DAILY_MEASURES = (
    "precipitation_sum",
    "rain_sum",
    "precipitation_hours",
    "wind_gusts_10m_max",
    "et0_fao_evapotranspiration",
)
SOIL_MOISTURE = "soil_moisture_0_to_7cm"

# Loss counts in a disaster report: people, houses and public facilities.
CASUALTIES = ("meninggal", "hilang", "luka_sakit", "menderita_mengungsi")
HOUSE_DAMAGE = (
    "rumah_rusak_berat",
    "rumah_rusak_sedang",
    "rumah_rusak_ringan",
    "rumah_terendam",
)
FACILITY_DAMAGE = (
    "satuan_pendidikan_rusak",
    "rumah_ibadat_rusak",
    "fasilitas_pelayanan_kesehatan_rusak",
    "kantor_rusak",
    "jembatan_rusak",
)
LOSSES = CASUALTIES + HOUSE_DAMAGE + FACILITY_DAMAGE

# Mappings from the headers in the agencies' CSV exports to column names.
DISASTER_HEADERS = {
    "Kode Kabupaten": "kode_kabupaten",
    "Tahun": "tahun",
    "Jenis Bencana": "jenis_bencana",
    "Jumlah Kejadian": "jumlah_kejadian",
    "Meninggal": "meninggal",
    "Hilang": "hilang",
    "Luka / Sakit": "luka_sakit",
    "menderita_mengungsi": "menderita_mengungsi",
    "Rumah Rusak Berat": "rumah_rusak_berat",
    "Rumah Rusak Sedang": "rumah_rusak_sedang",
    "Rumah Rusak Ringan": "rumah_rusak_ringan",
    "Rumah Terendam": "rumah_terendam",
    "Satuan Pendidikan Rusak": "satuan_pendidikan_rusak",
    "Rumah Ibadat Rusak": "rumah_ibadat_rusak",
    "Fasilitas Pelayanan Kesehatan Rusak": "fasilitas_pelayanan_kesehatan_rusak",
    "Kantor Rusak": "kantor_rusak",
    "Jembatan Rusak": "jembatan_rusak",
    "Keterangan": "keterangan",
}
HAZARD_HEADERS = {
    "Category": "category",
    "Luas Bahaya(Ha)": "luas_bahaya_ha",
    "Jiwa Terpapar": "jiwa_terpapar",
    "Fisik (Rp. Miliyar)": "fisik_rp_miliar",
    "Ekonomi (Rp. Miliyar)": "ekonomi_rp_miliar",
    "Lingkungan (Ha)": "lingkungan_ha",
}


def _struct_ddl(schema: Schema) -> str:
    return f"struct<{','.join(f'{name}:{dtype}' for name, dtype in schema.items())}>"


def _open_data_schema(measure: str, dtype: str) -> Schema:
    return {
        "id": "bigint",
        "kode_provinsi": "bigint",
        "nama_provinsi": "string",
        "kode_kabupaten_kota": "string",
        "nama_kabupaten_kota": "string",
        measure: dtype,
        "satuan": "string",
        "tahun": "int",
    }


WEATHER_REQUEST = {
    "kode_kemendagri": "string",
    "nama_clean": "string",
    "nama_singkat": "string",
    "tipe": "string",
    "latitude_request": "double",
    "longitude_request": "double",
    "periode_start": "string",
    "periode_end": "string",
    "daily_variables_requested": "array<string>",
    "hourly_variables_requested": "array<string>",
}
WEATHER_DOCUMENT = {
    "metadata_wilayah": _struct_ddl(WEATHER_REQUEST),
    "daily": _struct_ddl(
        {"time": "array<string>", **dict.fromkeys(DAILY_MEASURES, "array<double>")}
    ),
    "hourly": _struct_ddl({"time": "array<string>", SOIL_MOISTURE: "array<double>"}),
}

RAW_TABLES: dict[str, Schema] = {
    "region_master": {
        "kode_kemendagri": "string",
        "nama_clean": "string",
        "nama_singkat": "string",
        "tipe": "string",
        "latitude": "double",
        "longitude": "double",
        "bps_kode": "string",
    },
    "flood_counts": _open_data_schema("jumlah_banjir", "bigint"),
    "waste_amounts": _open_data_schema("jumlah_sampah", "double"),
    "risk_index": _open_data_schema("indeks_risiko_bencana", "double"),
    "hazard_exposure": {
        "category": "string",
        "luas_bahaya_ha": "bigint",
        "jiwa_terpapar": "bigint",
        "fisik_rp_miliar": "double",
        "ekonomi_rp_miliar": "double",
        "lingkungan_ha": "bigint",
    },
    "disaster_reports": {
        "report_id": "bigint",
        "kode_kabupaten": "double",
        "kabupaten": "string",
        "tahun": "int",
        "tanggal": "date",
        "jenis_bencana": "string",
        "jumlah_kejadian": "double",
        **dict.fromkeys(LOSSES, "bigint"),
        "keterangan": "string",
        "reported_at": "timestamp_ntz",
    },
    "disaster_files": {
        "file_id": "bigint",
        "file_name": "string",
        "csv_text": "string",
    },
    "weather_docs": {
        "doc_id": "bigint",
        "file_name": "string",
        "fetched_at": "timestamp_ntz",
        **WEATHER_DOCUMENT,
    },
    "flood_pages": {
        "response_id": "bigint",
        "source_url": "string",
        "page_skip": "bigint",
        "http_status": "int",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "weather_responses": {
        "response_id": "bigint",
        "latitude": "double",
        "longitude": "double",
        "http_status": "int",
        "body": "string",
    },
    "landed_files": {
        "file_name": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp_ntz",
    },
}

_DESCRIPTIVE_COLUMNS = ("id", "kode_provinsi", "nama_provinsi", "nama_kabupaten_kota")

# Columns a source may omit. Of these, only casualties are summed; exports omit them when there are no casualties.
OPTIONAL_COLUMNS = {
    "region_master": ("bps_kode",),
    "flood_counts": (*_DESCRIPTIVE_COLUMNS, "satuan"),
    "waste_amounts": _DESCRIPTIVE_COLUMNS,
    "risk_index": (*_DESCRIPTIVE_COLUMNS, "satuan"),
    "hazard_exposure": tuple(
        name for name in HAZARD_HEADERS.values() if name != "category"
    ),
    "disaster_reports": (
        "report_id",
        "kabupaten",
        "tanggal",
        *CASUALTIES,
        "keterangan",
        "reported_at",
    ),
    "weather_docs": ("file_name", "fetched_at", "hourly"),
}


def get_required_columns(table_name: str) -> list[str]:
    """Return the columns a raw table must have to produce correct results."""
    return [
        name
        for name in RAW_TABLES[table_name]
        if name not in OPTIONAL_COLUMNS.get(table_name, ())
    ]
