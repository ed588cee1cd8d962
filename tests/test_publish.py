"""Tests for JDBC publishing, using Spark's bundled Derby as an embedded in-memory database."""

import uuid

import pytest
from aeromart.errors import ConfigurationError
from aeromart.plans.star import Star
from aeromart.sources.sql_database import SqlDatabase
from tests.support.comparison import rows


@pytest.fixture
def url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def star(spark, awkward_dir):
    return Star.from_folder(spark, awkward_dir)


def test_rejects_unsupported_database(spark):
    with pytest.raises(ConfigurationError):
        SqlDatabase(spark, "jdbc:other://host/db")
