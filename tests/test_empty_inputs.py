"""Test that every job handles empty input tables."""

import pytest

from newsloom.cli import discover_jobs
from tests.odd_tables import write_tables


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", discover_jobs())
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert discover_jobs()[name](spark, empty_dir).collect() == []
