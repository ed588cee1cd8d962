"""Tests for CSV export record counts across input split boundaries. All data is synthetic."""

import random

import pyarrow as pa

from aeromart.sources.csv_counts import count_exported_records
from aeromart.sources.csv_files import write_csv


def test_counts_match_rows_written(spark, tmp_path):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices('"",\n\n\r\\xé', k=rng.randrange(9))) for _ in range(1500)
    ]
    texts[700:702] = ["spans several ranges\n" * 300, None]
    df = spark.createDataFrame(pa.table({"a": texts, "b": texts[::-1]}))
    dfs = {"one": df.coalesce(1), "several": df.repartition(3), "empty": df.limit(0)}
    folders = {name: str(tmp_path / name) for name in dfs}
    for name, folder in folders.items():
        write_csv(dfs[name], folder, byte_order_mark=name == "one")

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    assert count_exported_records(session, folders) == {
        "one": 1500,
        "several": 1500,
        "empty": 0,
    }


def test_record_truncated_inside_quotes_is_not_counted(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text('a,b\n1,"x\ny"\n2,"cut\noff')
    (tmp_path / "part-1.csv").write_text("")
    assert count_exported_records(spark, {"cut": str(tmp_path)}) == {"cut": 1}
