"""Tests for table I/O, CSV exports with mixed headers, and StoredTable. Edge-case strings are synthetic."""

import csv
import io
import random
import shutil
from datetime import date, datetime
from functools import partial

import pyarrow.csv
import pyarrow.parquet
import pytest
from pyspark.sql.functions import raise_error, regexp_extract

from regionrisk import cli
from regionrisk.functions.numbers import finite_or_null
from regionrisk.operators.ranking import latest_versions
from regionrisk.plans import losses, source_check
from regionrisk.queries import cleaning, ingest
from regionrisk.runtime import create_small_dataframe
from regionrisk.sources.filesystem import CommitLog
from regionrisk.sources.raw import RawTables
from regionrisk.sources.schemas import CASUALTIES, DISASTER_HEADERS, RAW_TABLES
from regionrisk.sources.stored_table import StoredTable
from regionrisk.sources.table_files import read_csv_by_name, read_table, write_table
from tests.support import (
    TaskLog,
    make_arrow_table,
    assert_same_rows,
    make_df,
    read_raw_rows,
    collect_sorted_tuples,
)

TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "0701",
    'say "hi", twice',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "back\\",
    '"',
    "#1",
    "é",
]
SCHEMA = {
    "text": "string",
    "x": "double",
    "n": "bigint",
    "flag": "boolean",
    "day": "date",
    "at": "timestamp_ntz",
}
ROWS = [
    *({"text": text} for text in TEXTS),
    *({"x": x} for x in (0.1 + 0.2, 1e-300, float("nan"), -float("inf"))),
    {
        "n": 2**62 + 1,
        "flag": False,
        "day": date(2020, 2, 29),
        "at": datetime(2026, 3, 1, 2, 3, 4, 567891),
    },
]
EXPORT_SCHEMA = {
    "file_id": "bigint",
    **{name: RAW_TABLES["disaster_reports"][name] for name in losses.EXPORT_COLUMNS},
}


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_write_read_round_trip(spark, tmp_path, file_format, rows):
    df = make_df(spark, SCHEMA, rows)
    path = str(tmp_path / "table")
    write_table(spark.range(5), path, file_format)
    assert write_table(df, path, file_format) == (len(rows), len(SCHEMA))
    assert_same_rows(read_table(spark, path, SCHEMA, file_format), df)
    if file_format == "csv":
        assert_same_rows(
            read_csv_by_name(spark, path, SCHEMA),
            df.withColumn("x", finite_or_null("x")),
        )


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.csv"
    notes_path.write_text("keep me")
    for target in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(target), "csv")
    assert notes_path.read_text() == "keep me"


def test_read_rejects_mismatched_csv_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="swapped.csv"):
        read_table(spark, str(tmp_path), {"a": "int", "b": "int"}, "csv").collect()


def test_raw_tables_reads_csv_exports(spark, tmp_path):
    csv_text = '\ufeff"Jiwa Terpapar","Fisik (Rp. Miliyar)","Category",Extra\r\n12.0,many,"Kota Hulu",1\r\n'
    (tmp_path / "hazard_exposure.csv").write_bytes(csv_text.encode())
    raw = RawTables(spark, str(tmp_path))
    assert dict(raw["hazard_exposure"].dtypes) == RAW_TABLES["hazard_exposure"]
    assert collect_sorted_tuples(raw["hazard_exposure"]) == [
        ("Kota Hulu", None, 12, None, None, None)
    ]
    with pytest.raises(FileNotFoundError, match="flood_counts"):
        raw["flood_counts"]


@pytest.mark.parametrize(
    ("last_record", "last_text", "is_split"),
    [
        ('9,"say ""hi"", twice"', 'say "hi", twice', True),
        ('9,a 5" pipe', 'a 5" pipe', True),
        ('9,"two\nlines"', "two\nlines", False),
        ('9","ends in ""\n8,and goes on"', 'ends in "\n8,and goes on', False),
    ],
)
def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, tmp_path, last_record, last_text, is_split
):
    session = spark.newSession()
    csv_path = tmp_path / "export.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    csv_path.write_bytes(
        ("\ufeffn,text\r\n" + '1,"a, b"\r\n' * 6_000 + last_record).encode()
    )
    df = read_csv_by_name(session, str(csv_path), SCHEMA)
    assert (df.rdd.getNumPartitions() > 1) == is_split
    assert dict(df.groupBy("text").count().collect()) == {"a, b": 6_000, last_text: 1}
    assert df.filter("n = 1").count() == 6_000


@pytest.mark.parametrize(
    ("file_format", "write"),
    [("csv", pyarrow.csv.write_csv), ("parquet", pyarrow.parquet.write_table)],
)
def test_renamed_columns_in_any_file_are_reported_as_missing(
    spark, odd_folder, tmp_path, file_format, write
):
    raw_dir = shutil.copytree(
        odd_folder,
        tmp_path / "raw data",
        ignore=shutil.ignore_patterns("flood_counts*"),
    )
    table_dir = raw_dir / f"flood_counts.{file_format}"
    table_dir.mkdir()
    schema = {
        "kode_kabupaten_kota": "string",
        "jumlah_banjir": "bigint",
        "tahun": "int",
    }
    arrow_table = make_arrow_table(schema, [dict(zip(schema, ["701", 9, 2020]))])
    write(
        arrow_table.rename_columns(["kode_kabupaten_kota", "floods", "year"]),
        table_dir / "renamed",
    )
    with pytest.raises(ValueError, match="flood_counts lacks jumlah_banjir, tahun"):
        cleaning.flood_yearly(spark, str(raw_dir))

    for file_name in ("a", "b", "z"):
        write(arrow_table, table_dir / file_name)
    results_df = source_check.check_raw_tables(
        RawTables(spark, str(raw_dir)), ["flood_counts"]
    )
    assert collect_sorted_tuples(results_df) == [
        ("flood_counts", None, ["jumlah_banjir", "tahun"], ["floods", "year"], 4, False)
    ]
    for job_args in (["clean"], ["check-sources", "--strict"]):
        assert not (tmp_path / "out").exists()
        with pytest.raises(ValueError, match="flood_counts lacks jumlah_banjir, tahun"):
            cli.main(
                [*job_args, "--input", str(raw_dir), "--output", str(tmp_path / "out")]
            )


def reference_parse_exports(files):
    def try_cast(text, dtype):
        try:
            return (
                {"string": str, "double": float}.get(dtype, int)(text) if text else None
            )
        except ValueError:
            return None

    csv.field_size_limit(10**7)
    rows = []
    for file in files:
        for record in csv.DictReader(
            io.StringIO(
                file["csv_text"].removeprefix("\ufeff").lstrip("\r\n"), newline=""
            )
        ):
            raw_values = dict.fromkeys(CASUALTIES, "0") | {
                DISASTER_HEADERS.get(key): text for key, text in record.items()
            }
            values = {
                name: try_cast(raw_values.get(name), dtype)
                for name, dtype in EXPORT_SCHEMA.items()
            }
            rows.append(values | {"file_id": file["file_id"]})
    return make_arrow_table(EXPORT_SCHEMA, rows)


def make_synthetic_exports():
    rng = random.Random(5)
    huge_field = '"' + 'a"",\n' * 50_000 + '"'
    csv_texts = [
        "",
        "Tahun",
        '\n\nTahun,Keterangan\n\n2020,a 5" pipe\n,\n2021,x',
        f"Keterangan\n{huge_field}",
    ]
    for _ in range(60):
        header = rng.sample(
            [*DISASTER_HEADERS, "No. Urut", "tahun"], rng.randint(2, 20)
        )
        cell_values = ["", "7", "-12", "2.5", "belum ada", *TEXTS[2:]]
        records = [
            rng.choices(cell_values, k=len(header) + rng.randint(-1, 1))
            for _ in range(rng.randint(0, 6))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        ).writerows([header, *records])
        csv_texts.append(rng.choice(["", "\ufeff"]) + buffer.getvalue())
    return [
        {"file_id": file_id, "file_name": f"{file_id}.csv", "csv_text": text}
        for file_id, text in enumerate(csv_texts)
    ]


def test_read_exports_with_mixed_headers_matches_python_csv_module(spark, tmp_path):
    files = make_synthetic_exports()
    for file in files:
        (tmp_path / file["file_name"]).write_bytes(file["csv_text"].encode())
    file_id = (
        regexp_extract("file_path", r"(\d+)\.csv$", 1).cast("bigint").alias("file_id")
    )
    records_df = losses.read_exports(spark, str(tmp_path)).select(
        file_id, *losses.EXPORT_COLUMNS
    )
    assert_same_rows(records_df, reference_parse_exports(files))


def test_impact_csv_scan_matches_python_csv_module(spark, medium_folder):
    expected = reference_parse_exports(read_raw_rows(medium_folder, "disaster_files"))
    assert_same_rows(ingest.impact_csv_scan(spark, medium_folder), expected)


def make_versioned_table(spark, folder):
    return StoredTable(
        spark,
        str(folder),
        ["key"],
        partial(latest_versions, keys=["key"], version=["version"]),
    )


def upsert(table, rows, batch_id=None):
    return table.merge(
        create_small_dataframe(table.spark, rows, "key int, version int"), batch_id
    )


def test_merge_writes_only_incoming_rows_until_compaction(spark, tmp_path):
    table = make_versioned_table(spark, tmp_path)
    expected = [(-1, 2), (1, 1), (2, 2), (6, 1)]
    for rows in ([(1, 1), (2, 1), (6, 1)], [(2, 2), (-1, 2)], [(6, 0)]):
        upsert(table, rows)
    assert collect_sorted_tuples(table.read()) == expected
    assert [
        spark.read.parquet(folder).count() for folder in table.current_folders()
    ] == [3, 2, 1]
    table.compact()
    (folder,) = table.current_folders()
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(spark.read.parquet(folder))
        == expected
    )


def test_merge_evaluates_changes_once(spark, tmp_path):
    table = make_versioned_table(spark, tmp_path / "table")
    evaluation_log = TaskLog(tmp_path / "evaluations")
    upsert(table, [(1, 1)])
    changes_df = create_small_dataframe(spark, [(1, 2)], "key int, version int")
    table.merge(
        changes_df.mapInArrow(
            lambda batches: evaluation_log.add(1) or batches, changes_df.schema
        )
    )
    assert (collect_sorted_tuples(table.read()), evaluation_log.entries()) == (
        [(1, 2)],
        [1],
    )


def test_merge_is_atomic_and_idempotent_on_retry(spark, tmp_path):
    table = make_versioned_table(spark, tmp_path)
    upsert(table, [(1, 1)], "first")
    with pytest.raises(Exception, match="lost executor"):
        table.merge(
            table.read().withColumn(
                "version", raise_error("lost executor").cast("int")
            ),
            "second",
        )
    assert collect_sorted_tuples(table.read()) == [(1, 1)]
    assert upsert(table, [(1, 2)], "second")
    table.compact()
    assert not any(
        upsert(make_versioned_table(spark, tmp_path), [(1, 3)], batch_id)
        for batch_id in ("first", "second")
    )
    assert collect_sorted_tuples(table.read()) == [(1, 2)]


def test_stored_table_handles_missing_table_and_empty_batches(spark, tmp_path):
    table = make_versioned_table(spark, tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        table.read()
    upsert(table, [])
    assert table.read().columns == ["key", "version"]
    upsert(table, [(1, 1)])
    upsert(table, [])
    assert collect_sorted_tuples(table.read()) == [(1, 1)]


def test_commit_log_loads_latest_entry_at_any_length(spark, tmp_path):
    for version in range(10):
        CommitLog(spark, str(tmp_path)).append({"number": version})
        assert CommitLog(spark, str(tmp_path)).state == {"number": version}


def test_commit_log_rejects_conflicting_concurrent_write(spark, tmp_path):
    first_writer = CommitLog(spark, str(tmp_path))
    second_writer = CommitLog(spark, str(tmp_path))
    first_writer.append({"by": "faster"})
    with pytest.raises(FileExistsError):
        second_writer.append({"by": "slower"})
    assert CommitLog(spark, str(tmp_path)).state == {"by": "faster"}
