"""Tests for resuming the end-to-end pipeline after a crash."""

from dataclasses import replace

import pytest

from aeromart.errors import ConfigurationError
from aeromart.jobs import end_to_end
from aeromart.schemas import RAW_FLIGHTS
from aeromart.sources.delivery import DeliveryFiles
from aeromart.sql_statements import load_statements
from tests.support.stops import Stop, stopping_at_commit
from tests.support.tables import write_tables

STATEMENTS = load_statements()


def test_resume_fails_when_sources_have_changed(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", {RAW_FLIGHTS: [{"age": "30"}]})
    settings = end_to_end.RunSettings(DeliveryFiles(data_dir), "changed_sources")
    job = end_to_end.RawToReportsPipeline(spark, settings, str(tmp_path / "out"))
    with stopping_at_commit(after=1, committed=True), pytest.raises(Stop):
        job.run()
    write_tables(tmp_path / "data", {RAW_FLIGHTS: [{"age": "31"}]})
    with pytest.raises(ConfigurationError, match="other sources"):
        job.run()
