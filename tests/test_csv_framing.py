"""Tests for CSV record framing with mixed line endings and quotes.

Python's ``csv`` module is the reference implementation. All data is synthetic.
"""

import csv
import gzip
import io
import random

import pytest

from aeromart.errors import DataQualityError
from aeromart.sources import csv_framing, csv_layouts
from aeromart.sources.csv_files import read_by_header, read_with_row_numbers
from tests.support.comparison import rows

COLUMNS = ["a", "b", "c"]
LINE_ENDS = ["\n", "\r", "\r\n"]
PIECES = [*'""",,,xxy é', *LINE_ENDS, "\n\r", "\\", "\0", "\uffff", "\x85", "\u2028"]


def reference_records(*texts):
    """Parse CSV texts in order into numbered three-field records, with empty fields as null."""
    records = []
    for text in texts:
        lines = io.StringIO(text.removeprefix("\ufeff"), newline="")
        records += list(filter(None, csv.reader(lines)))[1:]
    return [
        (n, *[f or None for f in [*record, "", ""][:3]])
        for n, record in enumerate(records, 1)
    ]


def generate_valid_csv(rng, count, line_endings, tokens=PIECES):
    def make_field():
        text = "".join(rng.choices(tokens, k=rng.randrange(6)))
        is_quoted = set(text) & set('",\r\n') or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    return "".join(
        f"{make_field()},{make_field()},{make_field()}{rng.choice(line_endings)}"
        for _ in range(count)
    )


def session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


def read(session, folder, texts, **options):
    for index, text in enumerate(texts):
        (folder / f"{index:04d}.csv").write_bytes(text.encode())
    return read_with_row_numbers(session, str(folder), COLUMNS, "number", **options)


@pytest.fixture
def attempts(monkeypatch):
    """Record each delimiter tried and the resulting bytes of text per input split."""
    calls = []
    original_fragments = csv_framing._fragments

    def fragments_spy(spark, uris, delimiter, limit):
        fragments_df = original_fragments(spark, uris, delimiter, limit)
        split_sizes = fragments_df.groupBy("file", "range_start").sum("bytes").collect()
        calls.append((delimiter, [size for *_, size in split_sizes]))
        return fragments_df

    monkeypatch.setattr(csv_framing, "_fragments", fragments_spy)
    return calls


def force_delimiter(monkeypatch, delimiter):
    monkeypatch.setattr(csv_layouts, "MAX_SHORT_FILE_BYTES", 0)
    monkeypatch.setattr(csv_framing, "_CUTS", delimiter)


@pytest.mark.parametrize("cut", ["\n", "\r", ",", ""])
def test_fuzzed_input_matches_python_csv_reader(spark, tmp_path, monkeypatch, cut):
    if cut:
        force_delimiter(monkeypatch, cut)
    rng = random.Random(cut)
    headers = ["a,b,c", "\ufeffa,b,c", '\r\n\na,"b",c', '"a\r\n",b,c']
    texts = [
        rng.choice(headers)
        + rng.choice(LINE_ENDS)
        + "".join(rng.choices(PIECES, k=size))
        for size in [*range(40), *range(40, 2000, 50)]
    ]
    assert rows(read(spark, tmp_path, texts)) == reference_records(*texts)


@pytest.mark.parametrize("cut", ["\n", "\r", ","])
@pytest.mark.parametrize("size", [100, 5000])
def test_handles_arbitrary_split_boundaries(
    spark, tmp_path, monkeypatch, attempts, cut, size
):
    force_delimiter(monkeypatch, cut)
    session = session_with_split_size(spark, 2**20)
    session.conf.set("spark.sql.files.minPartitionNum", "32")
    random_text = "".join(random.Random(cut).choices(PIECES, k=size))
    multiline_record = (
        '"' + "no quote, for several ranges\r\n" * (size // 100) + '",x,y\r'
    )
    texts = [
        "\n" * (size // 10) + "a,b,c\n1,2,3",
        f"a,b,c\r\n{multiline_record}{random_text}",
    ]
    assert rows(read(session, tmp_path, texts)) == reference_records(*texts)
    assert [delimiter for delimiter, _ in attempts] == [cut]


@pytest.mark.parametrize(
    ("halves", "cut"),
    [([LINE_ENDS] * 2, "\n"), ([["\r"]] * 2, "\r"), ([["\r"], ["\n"]], ",")],
    ids=["mixed", "only CR", "LF appended to CR"],
)
def test_large_multiline_file_is_split_evenly(spark, tmp_path, attempts, halves, cut):
    rng = random.Random(2)
    body = "".join(
        generate_valid_csv(rng, 1500, endings, [*'",xyz', *endings])
        for endings in halves
    )
    text = f"\ufeffa,b,c\r\n{body}last,,"
    records_df = read(
        session_with_split_size(spark, 4000), tmp_path, [text], strict=True
    )
    assert rows(records_df) == reference_records(text)
    final_delimiter, split_sizes = attempts[-1]
    assert final_delimiter == cut and len(split_sizes) > 8 and max(split_sizes) < 4200


def test_shuffles_only_multiline_records(spark, tmp_path, monkeypatch):
    materialized_dfs = []
    plans = []
    original_materialize = csv_framing.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(csv_framing, "materialize", materialize_spy)
    lines = [f'{n},"x",y{LINE_ENDS[n % 3]}' for n in range(4000)]
    text = "".join(["a,b,c\n", *lines[:2500], '"two\r\nlines",,\n', *lines[2500:]])
    assert rows(
        read(session_with_split_size(spark, 4000), tmp_path, [text])
    ) == reference_records(text)
    fragment_count, _, word_count, reassembled_count = (
        df.count() for df in materialized_dfs
    )
    assert 64 * word_count < fragment_count / 5 and reassembled_count == 1
    assert plans[-1].count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("cut", ["\n", ","])
def test_records_are_unchanged_above_broadcast_limit(spark, tmp_path, monkeypatch, cut):
    force_delimiter(monkeypatch, cut)
    monkeypatch.setattr(csv_framing, "MAX_BROADCAST_WORDS", 0)
    session = session_with_split_size(spark, 4000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [
        "a,b,c\n" + generate_valid_csv(random.Random(n), n, LINE_ENDS)
        for n in (7, 20, 900)
    ]
    assert rows(read(session, tmp_path, texts)) == reference_records(*texts)


def test_reads_file_with_no_suitable_split_delimiter(spark, tmp_path, attempts):
    text = "a\n" + '"x\ny"\n' * 200 + '"x\ry"\r' * 200
    assert rows(
        read(session_with_split_size(spark, 500), tmp_path, [text])
    ) == reference_records(text)
    assert [delimiter for delimiter, _ in attempts] == ["\n", "\r", ",", "\n"]


@pytest.fixture(params=["in one piece", "by ranges"])
def either_framing(request, monkeypatch):
    if request.param == "by ranges":
        monkeypatch.setattr(csv_layouts, "MAX_SHORT_FILE_BYTES", 0)


def test_small_files_are_not_shuffled_or_materialized(spark, tmp_path):
    (tmp_path / "short.csv").write_bytes(b'a,b,c\r\n1,"x\ny",z\r2,p,q')
    records_df = read_by_header(spark, str(tmp_path), COLUMNS, strict=True)
    assert rows(records_df) == [("1", "x\ny", "z"), ("2", "p", "q")]
    plan = records_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Parquet" not in plan


def test_small_file_threshold_uses_uncompressed_size(spark, tmp_path):
    (tmp_path / "short.csv").write_bytes(b'a\n"x\ny"\n')
    (tmp_path / "long.csv.gz").write_bytes(gzip.compress(b'a\n"x\ny"' + b"\n" * 5000))
    layouts = csv_layouts.find_layouts(
        session_with_split_size(spark, 4000), str(tmp_path)
    )
    (small_file,), (large_file,) = layouts.short, layouts.irregular
    assert small_file.endswith("short.csv") and large_file.endswith("long.csv.gz")


def test_strict_mode_rejects_unclosed_quote(spark, tmp_path, either_framing):
    with pytest.raises(
        DataQualityError, match="0001.csv has a quote that is never closed"
    ):
        read(spark, tmp_path, ['a,b,c\n1,"2\n",3', 'a,b,c\n1,2,"3\n'], strict=True)


def test_row_numbers_follow_file_name_order_across_file_types(
    spark, tmp_path, either_framing
):
    (tmp_path / "part 1.csv").write_bytes(b'a,b\r\n1,"x\ny"\n2,p\n3,q\r4,\xff\n')
    (tmp_path / "part!2.csv").write_bytes(b"b,a\rr,5\r\ns,6\n")
    (tmp_path / "part+[3].csv.gz").write_bytes(
        gzip.compress(b'B,A\n"t\r\nu",7\r\nv,8\r\n')
    )
    values = ["x\ny", "p", "q", "\ufffd", "r", "s", "t\r\nu", "v"]
    records_df = read_by_header(
        spark, str(tmp_path), ["place", "a", "b"], position="place"
    )
    assert rows(records_df) == [
        (n, str(n), value) for n, value in enumerate(values, start=1)
    ]


@pytest.mark.parametrize("record", ["1,2,3\r", '1,"2\r",3\r'])
def test_collects_only_headers_to_driver(
    spark, tmp_path, monkeypatch, either_framing, record
):
    df_class, collected = type(spark.range(0)), []
    original_collect = df_class.collect

    def collect_spy(df):
        collected.append(original_collect(df))
        return collected[-1]

    monkeypatch.setattr(df_class, "collect", collect_spy)
    assert read(spark, tmp_path, ["a,b,c\r" + record * 50_000]).count() == 50_000
    assert len(repr(collected)) < 5000


@pytest.mark.parametrize("start", ["", '"'])
def test_rejects_oversized_header(spark, tmp_path, either_framing, start):
    with pytest.raises(DataQualityError, match="0000.csv is too long for a header"):
        read(spark, tmp_path, [start + "a," * csv_layouts.MAX_HEADER_CHARACTERS])


def test_rejects_oversized_record_from_unclosed_quote(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_framing, "MAX_RECORD_BYTES", 3000)
    with pytest.raises(
        DataQualityError, match="0000.csv has a record of over 3000 bytes"
    ):
        read(
            session_with_split_size(spark, 1000),
            tmp_path,
            ['a,b,c\n1,"2,3\n' + "4,5,6\n" * 1000],
        )
