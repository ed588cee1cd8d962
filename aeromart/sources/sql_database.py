"""JDBC access to an external SQL database."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from aeromart.errors import ConfigurationError
from aeromart.session import is_local

URL_SETTING = "spark.aeromart.jdbc.url"


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL syntax. All supported databases have transactional DDL."""

    text_type: str
    rename_table: str
    upper_case_names: bool


DIALECTS = {
    "postgresql": Dialect(
        "TEXT", "ALTER TABLE {old} RENAME TO {new}", upper_case_names=False
    ),
    "derby": Dialect("CLOB", "RENAME TABLE {old} TO {new}", upper_case_names=True),
}


class SqlDatabase:
    """JDBC client that runs DDL and counts on the driver and writes rows from the executors.

    Tables use the connection's default schema. ``properties`` are JDBC connection properties
    such as ``user`` and ``password``. ``max_connections`` limits concurrent writers per table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        dialect_name = url.removeprefix("jdbc:").partition(":")[0]
        if dialect_name not in DIALECTS:
            raise ConfigurationError(
                f"The JDBC URL must be for one of: {', '.join(DIALECTS)}."
            )
        self.spark = spark
        self._dialect = DIALECTS[dialect_name]
        self._url = url
        self._properties = dict(properties or {})
        self._max_connections = max_connections

    def create_statement(
        self, table: str, types: Mapping[str, str], required: set[str]
    ) -> str:
        """Build a CREATE TABLE statement from the given Spark column types."""
        columns = [
            f"{self.quote(name)} {self._dialect.text_type if dtype == 'string' else dtype}"
            + (" NOT NULL" if name in required else "")
            for name, dtype in types.items()
        ]
        return f"CREATE TABLE {table} ({', '.join(columns)})"

    def rename_statement(self, old_name: str, new_name: str) -> str:
        return self._dialect.rename_table.format(old=old_name, new=new_name)

    def drop_statements(self, tables: Iterable[str]) -> list[str]:
        """Build DROP TABLE statements in the given order, skipping tables that do not exist."""
        with self._connection() as connection:
            result = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            existing = {
                result.getString("TABLE_NAME").lower() for _ in iter(result.next, False)
            }
        return [f"DROP TABLE {table}" for table in tables if table in existing]

    def quote(self, name: str) -> str:
        """Quote an identifier, using the database's case convention for unquoted identifiers."""
        return f'"{name.upper() if self._dialect.upper_case_names else name}"'

    def execute(self, statements: Iterable[str]) -> None:
        """Run the statements in one transaction."""
        with self._connection() as connection:
            jdbc_statement = connection.createStatement()
            for sql in statements:
                jdbc_statement.executeUpdate(sql)
            connection.commit()

    def count(self, table: str) -> int:
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table}"
            )
            result.next()
            return result.getLong(1)

    def insert(self, table: str, df: DataFrame) -> None:
        writer = df.write.options(batchsize=10_000, numPartitions=self._max_connections)
        writer.jdbc(self._url, table, mode="append", properties=self._properties)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[SqlDatabase]:
    """Yield the database at ``spark.aeromart.jdbc.url``, or a temporary one dropped on exit.

    The fallback is an embedded in-memory database using the Derby library bundled with Spark.
    It is visible only to the driver process, so it works only in local mode.
    """
    if url := spark.conf.get(URL_SETTING, None):
        yield SqlDatabase(spark, url)
        return
    if not is_local(spark):
        raise ConfigurationError(
            f"Set {URL_SETTING} to a database that all executors can reach."
        )

    java = spark._jvm.java
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    # Derby would otherwise write a log file into the working directory.
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    try:
        yield SqlDatabase(spark, f"{url};create=true")
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
