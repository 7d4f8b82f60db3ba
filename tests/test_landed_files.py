"""Tests for validating and loading landed files. All malformed files here are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from gaugehouse.errors import SchemaMismatchError
from gaugehouse.plans.ingest import load_landed_files
from gaugehouse.schemas import READING_COLUMNS
from gaugehouse.sources import landed_files
from gaugehouse.sources.deliveries import CsvFolder
from tests.support import (
    assert_rows_equal,
    jan_timestamp,
    readings_to_csv,
    create_df,
    jan_date,
    make_reading,
    readings,
)

CSV_HEADER = ",".join(READING_COLUMNS)
EMPTY_TRAILING_FIELDS = "," * 13


def files(spark, *contents):
    rows = [
        (file_id, "f.csv", jan_timestamp(1), content)
        for file_id, content in enumerate(contents)
    ]
    return create_df(spark, rows, "landed_files")


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_records_round_trip(spark, quoting):
    rng = random.Random(3)
    records = [
        [rng.choice([jan_date(60), ""])]
        + ["".join(rng.choices(',"" \\#0北', k=rng.randrange(5))) for _ in range(13)]
        for _ in range(1000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([["any header"], *records])
    loaded_df = landed_files.records(
        landed_files.filter_valid_files(files(spark, buffer.getvalue()))
    )
    expected = [tuple(field or None for field in record) for record in records]
    assert_rows_equal(loaded_df, " ".join(READING_COLUMNS), expected)


def test_audit_counts_malformed_records_and_flags_duplicate_files(spark):
    valid_csv = f"h\r\n2024-02-29{EMPTY_TRAILING_FIELDS}\r\n\r\n{EMPTY_TRAILING_FIELDS}"
    malformed_csv = f'h\n\n2023-02-29{EMPTY_TRAILING_FIELDS}\n2024-1-01{EMPTY_TRAILING_FIELDS}\n{EMPTY_TRAILING_FIELDS},\n{EMPTY_TRAILING_FIELDS}"cut, sho'
    assert_rows_equal(
        landed_files.audit_files(
            files(spark, valid_csv, malformed_csv, "h\n", "", None, None, valid_csv)
        ),
        "file_id records bad_width bad_dates first_bad_line verdict is_repeat",
        [
            (0, 2, 0, 0, None, "sound", False),
            (1, 4, 2, 2, 3, "refused", False),
            *((file_id, 0, 0, 0, None, "empty", False) for file_id in (2, 3, 4, 5)),
            (6, 2, 0, 0, None, "sound", True),
        ],
    )


def test_malformed_file_is_fully_quarantined_and_duplicate_loads_twice(
    spark, warehouse
):
    valid_csv = readings_to_csv(make_reading(1))
    load_landed_files(
        warehouse, files(spark, valid_csv, valid_csv + "short,line", None, valid_csv)
    )
    assert_rows_equal(
        warehouse.read("raw.readings"),
        "file_id input_date",
        [(0, jan_date(1)), (3, jan_date(1))],
    )
    reasons = dict(
        warehouse.read("quarantine.files").select("file_id", "reason").collect()
    )
    assert (
        reasons.keys() == {1, 2}
        and "line 3" in reasons[1]
        and reasons[2] == "no records"
    )


def test_headers_are_compared_as_sets(spark):
    reordered_header = " , ".join(READING_COLUMNS[::-1]).upper()
    compatible_csv = f"\N{ZERO WIDTH NO-BREAK SPACE}{reordered_header},,\r\nx"
    changed_header = CSV_HEADER.replace("obs_time", "time,snow,snow")
    assert_rows_equal(
        landed_files.detect_header_changes(
            files(spark, compatible_csv, changed_header, None)
        ),
        "file_id added missing passes",
        [
            (0, "", "", True),
            (1, "snow,time", "obs_time", False),
            (2, "", ",".join(sorted(READING_COLUMNS)), False),
        ],
    )


def test_header_check_rejects_changed_header_before_writing(spark, warehouse):
    valid_csv = readings_to_csv(make_reading(1))
    load_landed_files(warehouse, files(spark, valid_csv), check_headers=True)
    files_df = files(spark, valid_csv, valid_csv.replace("humidity_pct", "humidity"))
    with pytest.raises(
        SchemaMismatchError, match=r"added \[humidity\], missing \[humidity_pct\]"
    ):
        load_landed_files(warehouse, files_df, check_headers=True)
    assert warehouse.read("raw.readings").count() == 1


def test_loads_csv_files_from_directory(spark, warehouse, tmp_path):
    (tmp_path / "one.csv").write_text(
        readings_to_csv(make_reading(wind_direction_avg="北")), "utf-8-sig"
    )
    (tmp_path / "notes.txt").write_text(readings_to_csv(make_reading()))
    load_landed_files(warehouse, CsvFolder(spark, str(tmp_path)))
    assert_rows_equal(
        warehouse.read("raw.readings"), "city_code wind_direction_avg", [("0001", "北")]
    )


def test_large_file_is_split_across_partitions_but_validated_as_one(
    spark, warehouse, tmp_path
):
    cells = [f'"{number}, ""a"" \\"' for number in range(2000)]
    valid_csv = readings_to_csv(*(make_reading(temperature_c=cell) for cell in cells))
    (tmp_path / "sound.csv").write_text(valid_csv, newline="\r\n")
    (tmp_path / "cut short+.csv").write_text(valid_csv + "2024-01-01,01")
    (tmp_path / "header.csv").write_text(CSV_HEADER.replace("obs_time", "time"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    folder = CsvFolder(session, str(tmp_path))

    assert len(folder.records().select(spark_partition_id()).distinct().collect()) > 3
    assert_rows_equal(
        folder.records(), "temperature_c", [(f'{n}, "a" \\',) for n in range(2000)]
    )
    field_count_reason = "1 records of the wrong width and 0 with a bad date"
    expected_rejections = [
        ("cut short+.csv", field_count_reason),
        ("header.csv", "no records"),
    ]
    assert_rows_equal(folder.refused, "file_name reason", expected_rejections)
    with pytest.raises(SchemaMismatchError, match=r"added \[time\]"):
        load_landed_files(warehouse, folder, check_headers=True)


def test_multipart_extract_is_read_as_single_named_file(spark, warehouse):
    df = readings(
        spark, make_reading(1), make_reading(1, city="2"), make_reading(2)
    ).select(READING_COLUMNS)
    warehouse.landing.put(df.repartition(3), "Data_Weather-20240101.csv")
    folder = CsvFolder(spark, warehouse.path("landing"))
    assert_rows_equal(folder.files, "file_name", [("Data_Weather-20240101.csv",)])
    assert_rows_equal(
        folder.corrections([jan_date(1)]), "city_code", [("0001",), ("2",)]
    )
