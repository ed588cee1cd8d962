"""Fault injection helpers that crash a job at commits and catalog DDL statements."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from threading import Lock
from unittest.mock import patch

from pyspark.sql import SparkSession

from aeromart.sources import files


class Stop(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stopping_at_commit(after: int = 0, *, committed: bool = False) -> Iterator[None]:
    """Allow ``after`` commits, then crash before the next one, or after it if ``committed``."""
    original_create_text = files.create_text
    commit_counter = count()

    def commit_or_crash(*args: object) -> None:
        should_crash = next(commit_counter) == after
        if committed or not should_crash:
            original_create_text(*args)
        if should_crash:
            raise Stop

    with patch.object(files, "create_text", commit_or_crash):
        yield


@contextmanager
def after_each_catalog_statement(action: Callable[[], None]) -> Iterator[None]:
    """Call ``action`` after each table or view DDL statement.

    This covers every state that a crash could leave the catalog in.
    """
    original_sql, ddl_lock = SparkSession.sql, Lock()

    def sql_with_hook(session: SparkSession, statement: str):
        if not re.match("(ALTER|CREATE|DROP) (TABLE|VIEW)", statement):
            return original_sql(session, statement)
        with ddl_lock:
            result = original_sql(session, statement)
            action()
        return result

    with patch.object(SparkSession, "sql", sql_with_hook):
        yield


@contextmanager
def stopping_at_catalog_statement(after: int) -> Iterator[None]:
    """Allow ``after`` DDL statements, then crash immediately after the next one."""
    statement_counter = count()

    def maybe_crash() -> None:
        if next(statement_counter) >= after:
            raise Stop

    with after_each_catalog_statement(maybe_crash):
        yield


def drop_catalog_entries(spark: SparkSession, schema: str) -> None:
    """Drop a schema's catalog entries but keep its files, as can happen when a session ends."""
    views = {row.viewName for row in spark.sql(f"SHOW VIEWS IN {schema}").collect()}
    for row in spark.sql(f"SHOW TABLES IN {schema}").where("NOT isTemporary").collect():
        object_type = "VIEW" if row.tableName in views else "TABLE"
        spark.sql(f"DROP {object_type} {schema}.{row.tableName}")
