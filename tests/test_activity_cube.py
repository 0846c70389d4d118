"""Tests for the activity cube: edge cases, hot keys and partitioning. All events are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from tests.comparing import rows_of
from tests.samples import DAY, NOON, WALK_IN_PATIENT_ID, create_events_df
from wardflow.dashboards.workload import activity_cube
from wardflow.operators import skew
from wardflow.session import session_settings


def brute_force_cube(events):
    patients_by_group = defaultdict(list)
    for patient, action, resource, time in events:
        month = time and time.date().replace(day=1)
        dimensions_by_bit = {
            4: month,
            2: "Unknown" if action is None else action,
            1: resource,
        }
        for grouping_id in range(8):
            group_key = (
                None if grouping_id & bit else value
                for bit, value in dimensions_by_bit.items()
            )
            patients_by_group[grouping_id, *group_key].append(patient)
    return [
        (*key, len(patient_ids), len(set(patient_ids) - {None}))
        for key, patient_ids in patients_by_group.items()
    ]


@pytest.mark.parametrize(
    "slice_rows", ["4", "5000"], ids=["hot ids apart", "no id hot"]
)
@pytest.mark.parametrize(
    "patients",
    [
        [*"abcdefghijklmnopqrst", "", " a", *[WALK_IN_PATIENT_ID, None] * 10],
        [WALK_IN_PATIENT_ID],
        [None],
    ],
    ids=["mixed", "one id", "no id"],
)
def test_cube_matches_brute_force_with_nulls_and_duplicates(
    spark, patients, slice_rows
):
    rng = random.Random(3)
    actions = [None, "", "Unknown", "Consult"]
    resources = [None, "", "Desk", "Lab"]
    column_values = (
        patients,
        actions,
        resources,
        [None, NOON, NOON + DAY, NOON + 40 * DAY],
    )
    events = [tuple(map(rng.choice, column_values)) for _ in range(300)]
    events += events[:50]
    with session_settings(spark, {skew.MIN_SLICE_ROWS_CONF_KEY: slice_rows}):
        actual = rows_of(activity_cube(create_events_df(spark, events)))
    assert sorted(actual, key=repr) == sorted(brute_force_cube(events), key=repr)


def test_cube_has_no_grand_total_for_empty_input(spark):
    assert activity_cube(create_events_df(spark, [])).collect() == []


@pytest.mark.parametrize("size", [100, 300])
def test_partition_count_scales_with_input_size(spark, monkeypatch, capsys, size):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    events = [(f"p{i}", "Consult", "Desk", NOON) for i in range(size)]
    activity_cube(create_events_df(spark, events)).explain()
    partition_counts = re.findall(
        r"hashpartitioning\(patient_id#\d+, (\d+)\)", capsys.readouterr().out
    )
    assert partition_counts == [str(size // 10)]
