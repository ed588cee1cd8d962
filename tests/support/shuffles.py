"""Helpers to inspect which columns a job shuffles when tables exceed the broadcast threshold."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from hashlib import sha256
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from aeromart.schemas import RAW_AIRPORTS, RAW_FLIGHTS
from tests.support.tables import write_tables


def selective_broadcast_session(spark: SparkSession) -> SparkSession:
    """Return a session that broadcasts countries and dates, but not airports or passengers."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    return session


def write_skewed_delivery(folder: Path) -> str:
    """Write two months of synthetic flights with skewed keys.

    One airport and one passenger each account for about a third of the rows.
    """

    def fake_name(seed: int) -> str:
        return sha256(b"%d" % seed).hexdigest()[:20]

    airports = [
        {"ident": f"I{n}", "iata_code": f"C{n}", "name": fake_name(n)}
        for n in range(900)
    ]
    flights = [
        {
            "src_pos": n * 7919 % 4001,
            "passenger_id": fake_name(n % 1999 if n % 3 else 0),
            "first_name": fake_name(-n),
            "age": str(n % 90),
            "arrival_airport": f"C{n % 1000 if n % 3 != 1 else 0}" if n % 50 else None,
            "airport_name": fake_name(n % 7),
            "pilot_name": fake_name(n + 9000),
            "flight_status": ("Delayed", "On Time")[n % 2],
            "received_at": datetime(2025, 2 if n % 5 else 1, 9),
        }
        for n in range(4000)
    ]
    return write_tables(folder, {RAW_FLIGHTS: flights, RAW_AIRPORTS: airports})


def shuffled_columns(df: DataFrame) -> set[str]:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    inputs = re.findall(
        r"\) Exchange\nInput.*", explain(df._jdf.queryExecution(), "formatted")
    )
    return set(re.findall(r"(\w+)#", "".join(inputs)))


@contextmanager
def recording_shuffles(spark: SparkSession) -> Iterator[set[str]]:
    """Record the shuffled columns of every DataFrame written inside the context."""
    df_class, columns = type(spark.range(0)), set()
    original_write = df_class.write.fget

    def write_spy(df: DataFrame):
        columns.update(shuffled_columns(df))
        return original_write(df)

    with patch.object(df_class, "write", property(write_spy)):
        yield columns
