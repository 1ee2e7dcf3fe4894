"""Tests that every job succeeds on empty tables and returns only its fixed output rows, if any."""

import inspect

import pytest

from pricelever.cli import discover_commands
from pricelever.sources.tables import SCHEMAS
from tests.samples import add_parquet_file

JOBS = {
    name: job
    for name, job in discover_commands().items()
    if "data_dir" in inspect.signature(job).parameters
}
FIXED_ROW_COUNTS = {
    "catalogue_summary": 1,
    "estimator_scorecard": 5,
    "panel_profile": 4,
    "targeted_vs_blanket_discount": 1,
    "threshold_sensitivity": 81,
    "validate_release": 4,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        add_parquet_file(data_dir, table_name, [])
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_accepts_empty_tables(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(name, 0)
