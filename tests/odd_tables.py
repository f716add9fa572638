"""Small raw tables of edge-case rows. All names, addresses and malformed strings are synthetic test data."""

import json
import random
from datetime import date, datetime
from pathlib import Path

from regionrisk.sources.schemas import DAILY_MEASURES, LOSSES, SOIL_MOISTURE
from tests.support import append_raw_file

NAN, INFINITY = float("nan"), float("inf")
YEARS = range(2013, 2026)


def make_region(code, short_name, region_type="KAB", latitude=-6.5, longitude=107.0):
    names = {
        "nama_clean": f"{region_type} {short_name}",
        "nama_singkat": short_name,
        "tipe": region_type,
    }
    return {
        "kode_kemendagri": code,
        **names,
        "latitude": latitude,
        "longitude": longitude,
        "bps_kode": code,
    }


def make_weather_series(days, readings=None, **measures):
    """Build the daily and hourly series of a weather document; ``readings`` maps timestamps to soil moisture."""
    hourly = (
        {"time": list(readings), SOIL_MOISTURE: list(readings.values())}
        if readings
        else None
    )
    return {"daily": {"time": days, **measures}, "hourly": hourly}


def make_weather_document(
    doc_id,
    days,
    readings=None,
    *,
    code="0701",
    name="KAB HULU",
    fetched_at=None,
    **measures,
):
    file_metadata = {
        "doc_id": doc_id,
        "file_name": f"{code}.json",
        "fetched_at": fetched_at,
    }
    region_metadata = {"kode_kemendagri": code, "nama_clean": name}
    return {
        **file_metadata,
        "metadata_wilayah": region_metadata,
        **make_weather_series(days, readings, **measures),
    }


def records(start_id, count):
    return [
        {
            "id": record_id,
            "kode_kabupaten_kota": 701,
            "jumlah_banjir": record_id % 4,
            "satuan": "KEJADIAN",
            "tahun": 2020,
        }
        for record_id in range(start_id, start_id + count)
    ]


def make_attempt_log(responses):
    """Build ``flood_pages`` rows from (source, skip, status, body); non-null, non-string bodies are JSON-encoded."""
    return [
        {
            "response_id": response_id,
            "source_url": f"https://floods.example/{source}",
            "page_skip": skip,
            "http_status": status,
            "fetched_at": datetime(
                2026, 3, 1 + response_id % 28, microsecond=response_id
            ),
            "body": body if body is None or isinstance(body, str) else json.dumps(body),
        }
        for response_id, (source, skip, status, body) in enumerate(responses)
    ]


REGIONS = [
    make_region("0701", "HULU", latitude=-1.0),
    make_region("0771", "HULU", "KOTA", latitude=-1.0),
    make_region("3212", 'ÉLOK/TEPI "A", B', latitude=-2.0),
    make_region("4110", "KEMBAR", latitude=None),
    make_region("4111", "KEMBAR", latitude=NAN),
    make_region("4112", " RATA:50% +", latitude=-3.0),
    make_region("4113", "SIBUK", latitude=-4.0),
    make_region("4114", "DIAM", latitude=-5.0),
    make_region("4115", "RUSAK", latitude=-6.0),
    make_region("4116", "PUTUS", latitude=-7.0),
    make_region("10212", "MA'RU\nDUA", latitude=-8.0),
]

FLOOD_RESPONSES = [
    ("plain", 0, 200, {"data": records(0, 100), "meta": {"total_record": 230}}),
    ("plain", 100, 200, {"result": {"content": records(99, 100)}}),
    ("plain", 200, 200, records(199, 30)),
    ("plain", 300, 200, {"data": records(900, 5)}),
    ("plain", 50, 200, {"data": records(800, 5)}),
    ("retried", 0, None, None),
    ("retried", 0, 200, '{"data": [{"id": 1'),
    ("retried", 0, 200, {"data": "[]", "rows": records(0, 100)}),
    ("retried", 100, 200, {"data": []}),
    ("too_late", 0, 500, {"data": []}),
    ("too_late", 0, 503, "<html>Back soon</html>"),
    ("too_late", 0, 429, {"error": True}),
    ("too_late", 0, 200, {"data": records(0, 3)}),
    ("gap", 0, 200, {"data": records(0, 101)}),
    ("gap", 200, 200, {"data": records(200, 3)}),
    ("no_list", 0, 200, {"data": {"hint": "ask later"}}),
    ("no_list", 0, 200, {"data": records(0, 3)}),
    ("no_start", -100, 200, {"data": records(0, 100)}),
    ("empty", 0, 200, {"items": []}),
    (
        "texts",
        0,
        200,
        [
            {"satuan": text}
            for text in (None, "", " ", 'a "b", c', "x\r\ny", "\\", "#", None)
        ]
        + [7],
    ),
]


def write(folder: Path) -> str:
    """Write all raw tables under ``folder``."""
    rng = random.Random(7)
    tables = {
        "region_master": REGIONS,
        "flood_counts": _make_open_data_rows(
            rng, "jumlah_banjir", [None, 0, 0, 1, 3, 4, 10, 11, 75], ["KEJADIAN", None]
        ),
        "waste_amounts": _make_open_data_rows(
            rng,
            "jumlah_sampah",
            [None, NAN, INFINITY, 0.0, 12.5, 980.25, 7e5],
            ["TON", "TON", " ton", "", None],
        ),
        "risk_index": _make_open_data_rows(
            rng, "indeks_risiko_bencana", [None, NAN, 88.0, 152.4], ["POIN"]
        )
        + [
            {
                "id": 0,
                "kode_kabupaten_kota": "4111",
                "tahun": 1999,
                "indeks_risiko_bencana": 5.0,
            }
        ],
        "hazard_exposure": [
            {
                "category": name,
                "luas_bahaya_ha": i or None,
                "fisik_rp_miliar": [1.5, NAN][i % 2],
            }
            for i, name in enumerate(
                [
                    "Hulu",
                    "Hulu",
                    " HULU ",
                    "kota hulu",
                    "Kota  Hulu",
                    "Kembar",
                    "",
                    None,
                ]
            )
        ],
        "disaster_reports": _make_disaster_reports(rng),
        "disaster_files": [
            {"file_id": 1, "file_name": "a.csv", "csv_text": "Tahun,Hilang\n2020,\n"}
        ],
        "weather_docs": _make_weather_documents(rng),
        "flood_pages": make_attempt_log(FLOOD_RESPONSES),
        "weather_responses": weather_responses(),
        "landed_files": [
            {"file_name": name, "size_bytes": size, "modified_at": datetime(2026, 1, 1)}
            for name, size in {
                "0701_hulu.json": 9,
                "0771_hulu.json": 0,
                "4113_SIBUK.JSON": 9,
                "x.json": 9,
            }.items()
        ],
    }
    for name, rows in tables.items():
        append_raw_file(folder, name, rows[::2])
        append_raw_file(folder, name, rows[1::2])
    return str(folder)


def weather_responses():
    days = ["2025-12-01", "2025-12-02"]
    valid_body = json.dumps(
        {
            "elevation": 24.5,
            **make_weather_series(days, {"2025-12-01T05:00": 0.25}, rain_sum=[1, None]),
        }
    )
    attempts_by_latitude = {
        -1.0: [(429, None), (200, valid_body), (500, None)],
        -2.0: [(200, valid_body)],
        -3.0: [(429, None)] * 4 + [(200, '{"metadata_wilayah": 1}')],
        -4.0: [(429, None)] * 5 + [(200, valid_body)],
        -5.0: [(429, None)] * 2,
        -6.0: [(500, valid_body), (200, valid_body)],
        -7.0: [(200, valid_body[:40]), (200, valid_body)],
        -8.0: [(200, "[]")],
    }
    responses = [
        (latitude, *attempt)
        for latitude, attempts in attempts_by_latitude.items()
        for attempt in attempts
    ]
    return [
        {
            "response_id": response_id,
            "latitude": latitude,
            "longitude": 107.0,
            "http_status": status,
            "body": body,
        }
        for response_id, (latitude, status, body) in enumerate(responses)
    ]


def _make_open_data_rows(rng, measure, values, units):
    valid_codes = [
        "701",
        "0701",
        " 00701 ",
        "701.0",
        "771",
        "3212.75",
        "4110",
        "4111",
        "10212",
        "9999",
    ]
    codes = [*valid_codes, "701.", "-701", "7e2", "701\n", "٧٠١", "1" * 16, "", None]
    rows = [
        {
            "id": i // 2,
            "kode_kabupaten_kota": rng.choice(codes),
            measure: rng.choice(values),
            "satuan": rng.choice(units),
            "tahun": rng.choice([*YEARS, None]),
        }
        for i in range(220)
    ]
    return rows + rows[:9]


def _make_disaster_reports(rng):
    rows = [
        {
            "report_id": i // 2,
            "kode_kabupaten": rng.choice(
                [7.01] * 6 + [7.71, 32.12, 41.1, 102.12, 0.125, -1.0, 2e12, NAN, None]
            ),
            "tahun": rng.choice([2009, *YEARS, None]),
            "tanggal": date(YEARS[i % 13], 1 + i % 2, 1 + i % 3) if i % 7 else None,
            "jenis_bencana": rng.choice(
                ["BANJIR"] * 5 + ["Banjir", "BANJIR ", "BANJIR BANDANG", None]
            ),
            "jumlah_kejadian": rng.choice([1.0, 0.5, 0.0, NAN, None]),
            **{
                name: rng.choice([None, 0, 0, 1, 2, 3, 5, 8, 9, 4000])
                for name in LOSSES
            },
            "reported_at": rng.choice(
                [None, datetime(2023, 12, 31, 23, 59, 59), datetime(2024, 1, 1)]
            ),
        }
        for i in range(400)
    ]
    return rows + rows[:31]


def _make_weather_documents(rng):
    def sample_values(count):
        return [
            rng.choice([None, NAN, -INFINITY, 0.0, 0.5, 7.25, 50.0, 750.0])
            for _ in range(count)
        ]

    documents = []
    for doc_id in range(60):
        days = [
            f"{rng.choice(YEARS)}-0{rng.randint(1, 2)}-0{rng.randint(1, 2)}"
            for _ in range(6)
        ]
        days += [days[0], "2019-02-30", "2019-2-3", "2019-02-03T00:00", "", None]
        time_suffixes = [
            "T00:00",
            "T13:30",
            "T23:59",
            "T24:00",
            "T1:00",
            " 05:00",
            "T05:00:00",
        ]
        timestamps = [
            rng.choice(days[:8]) + rng.choice(time_suffixes) for _ in range(20)
        ]
        documents.append(
            make_weather_document(
                doc_id,
                days,
                dict(zip(timestamps, sample_values(20))) if doc_id % 4 else None,
                code=rng.choice(["0701", "0701", "0771", "3212", "4110", "8888", None]),
                name=rng.choice(["SATU", "SATU", "satu", "", None]),
                fetched_at=rng.choice(
                    [None, datetime(2026, 2, 28), datetime(2026, 3, 1)]
                ),
                **{
                    name: sample_values(len(days)) if rng.random() < 0.9 else None
                    for name in DAILY_MEASURES
                },
            )
        )
    documents[1]["daily"]["rain_sum"] = [1.0]
    documents[2]["hourly"][SOIL_MOISTURE] = []
    documents[3]["hourly"]["time"] = None
    documents[4]["daily"] = None
    documents[5]["metadata_wilayah"] = None
    documents[6]["daily"] = {"time": []}
    return documents
