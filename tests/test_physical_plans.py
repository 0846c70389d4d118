"""Tests for the Spark physical plan properties that determine how the jobs scale."""

import re

import pytest

from tests.samples import create_events_df, make_path_events
from wardflow.dashboards import queries as dashboards
from wardflow.dashboards import workload
from wardflow.operators.messages import add_event_columns
from wardflow.pathways import flow
from wardflow.pathways import queries as pathways
from wardflow.plans.incremental_mart import upsert_summaries
from wardflow.quality import queries as quality
from wardflow.sources.dataset import Dataset
from wardflow.sources.scratch import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan):
    return re.findall(r"Arguments: hashpartitioning\((.*)\)", plan)


def test_patient_summary_reads_two_columns_and_shuffles_once(spark, small_dir, plan_of):
    plan = plan_of(dashboards.patient_summary(spark, small_dir))
    assert "ReadSchema: struct<patient:string,date_time:timestamp_ntz>" in plan
    assert "partial_count" in plan
    assert len(extract_shuffle_keys(plan)) == 1


def test_payloads_are_parsed_once_when_filtered(spark, small_dir, plan_of):
    events_df = add_event_columns(Dataset(spark, small_dir).messages())
    plan = plan_of(events_df.where("patient_id IS NOT NULL AND event_name = 'Consult'"))
    assert plan.count("JsonToStructsEvaluator") + plan.count("from_json") == 1


def test_not_null_filters_are_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(pathways.patient_visits(spark, small_dir))
    assert "PushedFilters: [IsNotNull(patient), IsNotNull(date_time)]" in plan


def test_top_patients_are_limited_before_the_shuffle(spark, small_dir, plan_of):
    plan = plan_of(dashboards.top_patients_by_month(spark, small_dir))
    assert "row_number(), 10, Partial" in plan


def test_activity_cube_aggregates_before_expand(spark, small_dir, plan_of):
    plan = plan_of(workload.activity_cube(Dataset(spark, small_dir).events()))
    _, _, expand_subtree = plan.partition("\n\n")[0].partition("Expand")
    assert "HashAggregate" in expand_subtree
    assert not any(
        "patient_id" in keys and "grouping_id" in keys
        for keys in extract_shuffle_keys(plan)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        dashboards.resource_workload,
        pathways.approx_wait_percentiles,
        pathways.last_test_before_surgery,
        pathways.treatment_path_variants,
        quality.topic_offset_gaps,
    ],
)
def test_hot_keys_are_sliced_in_the_jvm(spark, odd_dir, plan_of, query):
    plan = plan_of(query(spark, odd_dir))
    assert any("_slice" in keys for keys in extract_shuffle_keys(plan))
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_cross_slice_state_reuses_window_exchange(spark, as_if_large, plan_of):
    events_df = materialize(
        create_events_df(spark, make_path_events("hot", "abc" * 100))
    )
    percentiles_df = flow.wait_percentiles(events_df)
    percentiles_df.collect()
    final_plan = plan_of(percentiles_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1 and "ReusedExchange" in final_plan


def test_upsert_shuffles_only_changed_patients(spark, small_dir, plan_of):
    mart_df = materialize(dashboards.patient_summary(spark, small_dir))
    plan_tree = plan_of(
        upsert_summaries(mart_df, materialize(mart_df.limit(3)))
    ).partition("\n\n")[0]
    merge_plan, _, passthrough_plan = plan_tree.partition("BroadcastHashJoin LeftAnti")
    assert merge_plan.index(" Exchange") < merge_plan.index(
        "BroadcastHashJoin LeftSemi"
    )
    assert passthrough_plan and " Exchange" not in passthrough_plan
