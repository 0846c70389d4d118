"""Care milestone analyses: inpatient stays, readmissions, preoperative tests and the funnel."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, element_at, lit, when

from wardflow.functions.clock import hours_between, truncate_to_month
from wardflow.operators.asof import asof_join
from wardflow.operators.skew import find_hot_keys
from wardflow.operators.staging import filter_not_null
from wardflow.session import create_small_dataframe
from wardflow.sources.scratch import materialize

READMISSION_WINDOW = timedelta(days=30)
FUNNEL_STAGES = ("Consult", "Admission", "Surgery", "Discharge")


def inpatient_stays(events: DataFrame) -> DataFrame:
    """Return each admission with its outcome: `discharged`, `admitted_again` or `open`.

    A second admission before any discharge means the discharge is missing from the log, so length
    of stay is computed only for discharged stays.
    """
    milestones = _materialize_milestones(events, ["Admission", "Discharge"])
    is_discharged = col("match.event_name") == "Discharge"
    discharge_time = when(is_discharged, col("match.event_datetime"))
    outcome = (
        when(is_discharged, "discharged")
        .when(~is_discharged, "admitted_again")
        .otherwise("open")
    )
    return _join_next_event(
        _filter_by_action(milestones, "Admission"), milestones
    ).select(
        "patient_id",
        col("event_datetime").alias("admission_time"),
        outcome.alias("outcome"),
        discharge_time.alias("discharge_time"),
        hours_between("event_datetime", discharge_time).alias("stay_hours"),
    )


def readmission_rate(
    events: DataFrame, window: timedelta = READMISSION_WINDOW
) -> DataFrame:
    """Compute the monthly share of discharges followed by an admission within `window`."""
    milestones = _materialize_milestones(events, ["Admission", "Discharge"])
    is_readmitted = col("match.event_datetime") - col("event_datetime") <= lit(window)
    return (
        _join_next_event(
            _filter_by_action(milestones, "Discharge"),
            _filter_by_action(milestones, "Admission"),
        )
        .groupBy(truncate_to_month("event_datetime").alias("discharge_month"))
        .agg(
            count("*").alias("discharges"), count_if(is_readmitted).alias("readmitted")
        )
        .withColumn("rate", col("readmitted") / col("discharges"))
    )


def last_test_before_surgery(events: DataFrame) -> DataFrame:
    """Return each surgery with the patient's latest blood test at or before it, if any."""
    milestones = _materialize_milestones(events, ["Surgery", "Blood test"], "resource")
    surgeries = _filter_by_action(milestones, "Surgery").drop("resource")
    tests = _filter_by_action(milestones, "Blood test")
    return asof_join(surgeries, tests, ["patient_id"], "event_datetime").select(
        "patient_id",
        col("event_datetime").alias("surgery_time"),
        col("match.event_datetime").alias("test_time"),
        col("match.resource").alias("test_resource"),
        hours_between("match.event_datetime", "event_datetime").alias("hours_before"),
    )


def funnel(events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """Compute the patient count and mean hours since funnel entry for each stage.

    A patient must reach each stage strictly after the previous one.
    """
    milestones = _materialize_milestones(events, stages)
    time = col("event_datetime")
    hot_keys = find_hot_keys(milestones, ["patient_id"])
    first_stage = _filter_by_action(milestones, stages[0]).groupBy("patient_id")
    reached_df = first_stage.agg(
        F.min(time).alias("entered"), F.min(time).alias("reached")
    )

    # Placeholder rows with null hours keep a stage in the result even if no patient reaches it.
    placeholders = [(stage_no, None) for stage_no in range(1, len(stages) + 1)]
    stage_hours = create_small_dataframe(
        events.sparkSession, placeholders, "stage_no int, hours double"
    )
    for stage_no, action in enumerate(stages, start=1):
        if stage_no > 1:
            reached_df = (
                hot_keys.join(_filter_by_action(milestones, action), reached_df)
                .filter(time > col("reached"))
                .groupBy("patient_id", "entered")
                .agg(F.min(time).alias("reached"))
            )
        hours = hours_between("entered", "reached")
        stage_hours = stage_hours.union(reached_df.select(lit(stage_no), hours))

    action = element_at(lit(list(stages)), col("stage_no")).alias("action")
    return stage_hours.groupBy("stage_no", action).agg(
        count("hours").alias("patients"), avg("hours").alias("mean_hours")
    )


def _materialize_milestones(
    events: DataFrame, actions: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Materialize the deduplicated events for `actions` so the full log is scanned only once."""
    milestones = filter_not_null(events, "patient_id", "event_datetime").filter(
        col("event_name").isin(*actions)
    )
    return materialize(
        milestones.select(
            "patient_id", "event_datetime", "event_name", *extra_columns
        ).distinct()
    )


def _filter_by_action(milestones: DataFrame, action: str) -> DataFrame:
    return milestones.filter(col("event_name") == action).drop("event_name")


def _join_next_event(milestones: DataFrame, candidates: DataFrame) -> DataFrame:
    return asof_join(
        milestones,
        candidates,
        ["patient_id"],
        "event_datetime",
        "forward",
        inclusive=False,
    )
