"""Malformed records are quarantined and replaced by corrections. All bad records are synthetic."""

import csv
import io
import random

import pytest

from aeromart.cli import main
from aeromart.errors import DataQualityError
from aeromart.jobs.landing import REJECTED_RECORDS, land_sources
from aeromart.jobs.quarantine import (
    apply_corrections,
    read_delivered_records,
    land_valid_records,
)
from aeromart.schemas import RAW_TABLES
from aeromart.sources.catalog import CatalogSchema
from aeromart.sources.csv_files import read_with_parse_errors
from tests.support.comparison import rows

VALID_FIELDS = ["", "x", " ", 'a"b', '"c,""d"', "é" * 300]


def expected_parse_error(record):
    try:
        (fields,) = csv.reader(io.StringIO(record, newline=""), strict=True)
    except csv.Error as error:
        return "unclosed quote" if "end of data" in str(error) else "stray quote"
    return {2: "too few fields", 3: None, 4: "too many fields"}[len(fields)]


def test_parse_errors_match_python_csv_for_every_read_strategy(spark, tmp_path):
    rng = random.Random(4)
    edge_case_fields = [*VALID_FIELDS, '"e\r\nf"', '"g"h']
    file_specs = {
        "1-plain": (VALID_FIELDS, 200),
        "2-short": (edge_case_fields, 30),
        "3-long": (edge_case_fields, 200),
    }
    expected = []
    for name, (fields, count) in file_specs.items():
        records = [
            ",".join(rng.choices(fields, k=rng.randint(2, 4))) for _ in range(count)
        ]
        records += ['1,2,"open'] if fields is edge_case_fields else []
        (tmp_path / name).write_bytes("\r\n".join(["a,b,c", *records]).encode())
        expected += [
            (error := expected_parse_error(text)) and (error, name, text)
            for text in records
        ]

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    actual = read_with_parse_errors(session, str(tmp_path), ["b"], "number").collect()
    parse_errors = {
        n: err and (err.fault, err.file.rpartition("/")[2], err.text)
        for n, _, err in actual
    }
    assert len(actual) == len(expected) and parse_errors == dict(
        enumerate(expected, start=1)
    )


def test_records_stay_quarantined_until_corrected(spark, tmp_path):
    def write_countries(*records):
        (tmp_path / "raw_countries.csv").write_text(
            "\n".join(["code,name,continent", *records])
        )

    def write_corrections(*records):
        (tmp_path / "resent.csv").write_text(
            "\n".join(["record_no,code,name,continent", *records])
        )
        return {"countries": str(tmp_path / "resent.csv")}

    def read_delivered_rows():
        return rows(read_delivered_records(schema), "record_no", "fields", "fault")

    for table in RAW_TABLES:
        (tmp_path / f"{table.file_name}.csv").write_text("")
    counts = {table.name: 0 for table in RAW_TABLES} | {"countries": 3}
    schema = CatalogSchema(spark, "quarantined")
    write_countries("AA,Up, Down,EU", "BB,Sound,AS", "CC,Cut")
    land_valid_records(str(tmp_path), counts, schema, max_rejected_share=0.7)
    unchanged_rows = [(2, ["BB", "Sound", "AS"], None), (3, None, "too few fields")]

    with pytest.raises(
        DataQualityError, match="2 of the 3 records of raw_countries are damaged"
    ):
        land_valid_records(str(tmp_path), counts, schema)
    with pytest.raises(
        DataQualityError, match="Record 1 of raw_countries is corrected in several"
    ):
        apply_corrections(schema, write_corrections("1,AA,Up,EU", "1,AA,Down,EU"))
    with pytest.raises(
        DataQualityError, match="Record 2 of raw_countries is not among"
    ):
        apply_corrections(schema, write_corrections("1,AA,Up,EU", "2,BB,Changed,AS"))
    assert read_delivered_rows() == [(1, None, "too many fields"), *unchanged_rows]

    path = write_corrections(*['1,AA,"Up, Down",EU'] * 2, "2,BB,Sound,AS")["countries"]
    command = [
        "admit-corrections",
        "--schema",
        "quarantined",
        "--corrections",
        f"countries={path}",
    ]
    assert main(command, spark.newSession()) == 0
    assert read_delivered_rows() == [
        (1, ["AA", "Up, Down", "EU"], None),
        *unchanged_rows,
    ]
    assert rows(schema.read(REJECTED_RECORDS), "text") == [("CC,Cut",)]

    write_countries("DD,Next,AF")
    land_sources(str(tmp_path), counts | {"countries": 1}, schema)
    assert read_delivered_rows() == [(1, ["DD", "Next", "AF"], None)]
