"""Tests that every query handles empty input tables."""

import pytest

from wardflow.cli import discover_queries

# These queries return one row per predefined stage or column, even for empty input.
FIXED_ROW_COUNTS = {"treatment_funnel": 4, "profile_raw_columns": 5}


@pytest.mark.parametrize("name", discover_queries())
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    assert len(
        discover_queries()[name](spark, empty_dir).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
