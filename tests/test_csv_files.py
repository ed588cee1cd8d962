"""Tests for CSV round trips and externally produced files. The malformed data is synthetic."""

import csv
import gzip
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from aeromart.errors import ConfigurationError, DataQualityError
from aeromart.schemas import RAW_COUNTRIES, RAW_NAVAIDS
from aeromart.sources import files
from aeromart.sources.csv_files import (
    cast_columns,
    read_by_header,
    read_export,
    write_csv,
)
from aeromart.sources.delivery import read_source_csv
from tests.support.comparison import rows
from tests.support.tables import create_df

TYPES = {"a": "string", "id": "int", "b": "string"}
PIECES = [
    *"\"\\,\n\r \t#'x\0\x1a",
    "\r\n",
    "NA",
    "null",
    "007",
    "é",
    "🛫",
    "\ufeff",
    " ",
]


def edge_case_records():
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(PIECES, k=rng.randrange(5))) or None for _ in range(6000)
    ]
    return list(zip(texts[::2], range(3000), texts[1::2]))


@pytest.mark.parametrize("byte_order_mark", [False, True])
def test_round_trip_preserves_arbitrary_text(spark, tmp_path, byte_order_mark):
    original_df = create_df(spark, "a string, id int, b string", edge_case_records())
    write_csv(original_df, str(tmp_path / "out"), byte_order_mark=byte_order_mark)
    parsed_df = cast_columns(
        read_by_header(spark, str(tmp_path / "out"), list(TYPES)), TYPES
    )
    assert rows(parsed_df, "id", "a", "b") == rows(original_df, "id", "a", "b")
    assert rows(read_export(spark, str(tmp_path / "out"), TYPES)) == rows(original_df)


def test_output_is_readable_by_python_csv_reader(spark, tmp_path):
    original_df = create_df(
        spark, "a string, id int, b string", edge_case_records()
    ).coalesce(1)
    write_csv(original_df, str(tmp_path / "out"), byte_order_mark=True)
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    assert csv_path.read_bytes().startswith(b"\xef\xbb\xbfa,id,b")
    with csv_path.open(encoding="utf-8-sig", newline="") as csv_file:
        parsed = [
            (a or None, int(n), b or None) for a, n, b in list(csv.reader(csv_file))[1:]
        ]
    assert parsed == edge_case_records()


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_reads_external_csv_with_any_line_ending(spark, tmp_path, line_end):
    line_breaks = ["\r", "\n", "\r\n", "\n\r", "x\r\ny", '"\r\n', '\r\n"']
    records = edge_case_records() + [
        (text, 3000 + n, text) for n, text in enumerate(line_breaks)
    ]
    with (tmp_path / "in.csv").open("w", encoding="utf-8-sig", newline="") as raw_csv:
        csv.writer(raw_csv, lineterminator=line_end).writerows([list(TYPES), *records])
    for strict in (False, True):
        raw_csv = read_by_header(spark, str(tmp_path), list(TYPES), strict=strict)
        parsed_df = cast_columns(raw_csv, TYPES)
        assert [tuple(row) for row in parsed_df.sort("id").collect()] == records


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_file_without_multiline_fields_is_split_into_partitions(
    spark, tmp_path, line_end
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    records = [
        r
        for r in edge_case_records()
        if not {"\r", "\n"} & {*(r[0] or ""), *(r[2] or "")}
    ]
    with (tmp_path / "in.csv").open("w", encoding="utf-8-sig", newline="") as csv_file:
        csv.writer(csv_file, lineterminator=line_end).writerows([list(TYPES), *records])
    parsed_df = cast_columns(
        read_by_header(session, str(tmp_path), list(TYPES), strict=True), TYPES
    )
    assert parsed_df.rdd.getNumPartitions() > 3
    assert [tuple(row) for row in parsed_df.sort("id").collect()] == records


def test_detects_multiline_fields_despite_stray_quotes(spark, tmp_path):
    (tmp_path / "1.csv").write_text('a,id,b\n5" disk,"two\nlines",3" disk\n')
    (tmp_path / "2.csv").write_text('"I\nD",a\n7,x\n')
    assert rows(read_by_header(spark, str(tmp_path), list(TYPES))) == [
        ('5" disk', "two\nlines", '3" disk'),
        ("x", "7", None),
    ]


@pytest.mark.parametrize(
    "body", ['1,"x\n2,y\n3,z\n', '1,"x\n2,y\n3,"z\n', "1,x\n2\n", "1,x\n2,y,z\n"]
)
def test_strict_mode_rejects_malformed_records(spark, tmp_path, body):
    (tmp_path / "in.csv").write_text("id,a\n" + body)
    with pytest.raises(
        (DataQualityError, Py4JJavaError, SparkRuntimeException), match="in.csv"
    ):
        read_by_header(spark, str(tmp_path), ["id", "a"], strict=True).collect()


def test_reads_files_with_different_layouts(spark, tmp_path):
    (tmp_path / "1 [first].csv").write_bytes(
        b'\xef\xbb\xbf"id","name",,"a.b`","CODE","Name"\n9,x,y,z,NA,Bad \xff\n'
    )
    (tmp_path / "2.csv.gz").write_bytes(
        gzip.compress(b"\ncontinent,code\nEU,AA\n\nAS\nOC,BB,x\n")
    )
    (tmp_path / "3.csv").write_bytes(b"")
    assert rows(read_source_csv(spark, str(tmp_path), RAW_COUNTRIES)) == [
        (1, "NA", "Bad \ufffd", None),
        (2, "AA", None, "EU"),
        (3, None, None, "AS"),
        (4, "BB", None, "OC"),
    ]


@pytest.mark.parametrize("multiline", [False, True])
def test_reads_many_files_using_per_file_headers(
    spark, tmp_path, monkeypatch, multiline
):
    for n in range(1100):
        (tmp_path / f"{n}.csv").write_text(
            f"src_pos,Code,Name\n{n},AA,x\n", encoding="utf-8-sig"
        )
    (tmp_path / "501.csv").write_text("Name,src_pos,Code\nx,501,AA\n")
    (tmp_path / "777.csv").write_text("src_pos,Code\n777,AA\n")
    monkeypatch.delattr(files, "open_lines")
    countries_df = read_source_csv(
        spark, str(tmp_path), RAW_COUNTRIES, multiline=multiline
    )
    expected = [(n, "AA", None if n == 777 else "x") for n in range(1100)]
    assert rows(countries_df, "src_pos", "code", "name") == expected


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ConfigurationError, match="notes.txt"):
            write_csv(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_source_positions_preserve_file_order_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    for name, ids in {"a.csv": range(1, 30), "b.csv": range(30, 3000)}.items():
        (tmp_path / name).write_text(
            "id,usageType\n" + "".join(f"{n},HI\n" for n in ids)
        )
    navaids_df = read_source_csv(session, str(tmp_path), RAW_NAVAIDS, multiline=False)
    expected = [(n, str(n), "HI") for n in range(1, 3000)]
    assert rows(navaids_df, "src_pos", "id", "usage_type") == expected


@pytest.mark.parametrize(
    ("contents", "complaint"),
    [
        (["AA,Alpha\n"], "names none of"),
        (["src_pos,code\n1,AA\n", "code\nBB\n"], "lacks src_pos"),
    ],
)
def test_rejects_invalid_headers(spark, tmp_path, contents, complaint):
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_text(content)
    with pytest.raises(DataQualityError, match=complaint):
        read_source_csv(spark, str(tmp_path), RAW_COUNTRIES)


def test_invalid_cast_raises_instead_of_returning_null(spark):
    with pytest.raises(SparkRuntimeException, match="id is not a valid int: seven"):
        cast_columns(
            create_df(spark, "id string", [("seven",)]), {"id": "int"}
        ).collect()


@pytest.mark.parametrize("record", ["1,2", "1,2,3,4"])
def test_strict_mode_field_count_includes_unselected_columns(spark, tmp_path, record):
    # The second record is intentionally malformed.
    (tmp_path / "wide.csv").write_text(f"a,b,c\n1,2,3\n{record}\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD_IN_PARSING"):
        read_by_header(spark, str(tmp_path), ["a", "b"], strict=True).collect()
