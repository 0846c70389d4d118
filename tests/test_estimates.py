"""Tests that approximate queries match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hll_sketch_estimate, length, when

from tests.comparing import rows_of, run_sql
from wardflow.dashboards.queries import approx_patients_by_month
from wardflow.functions.sketches import build_hll_sketch
from wardflow.network.queries import resource_rank
from wardflow.network.sql import HANDOVERS
from wardflow.pathways.queries import approx_wait_percentiles
from wardflow.quality.labels import find_heavy_hitters
from wardflow.quality.queries import approx_heavy_keys
from wardflow.sources.sql import MESSAGES, TIMESTAMPED_EVENTS, timeline_steps_sql
from wardflow.streaming.queries import stream_approx_patients


def assert_close_distinct_counts(result_df, sql, data_dir):
    estimates = {row[:-1]: row[-1] for row in rows_of(result_df)}
    exact_counts = {row[:-1]: row[-1] for row in rows_of(run_sql(sql, data_dir))}
    assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_monthly_patient_estimates(spark, data_dir):
    sql = f"""
        SELECT date_trunc('month', date_time)::DATE, coalesce(action_name, 'Unknown'), count(*),
               count(DISTINCT patient)
        FROM {TIMESTAMPED_EVENTS} GROUP BY ALL
    """
    assert_close_distinct_counts(
        approx_patients_by_month(spark, data_dir), sql, data_dir
    )


def test_streaming_patient_estimates(spark, data_dir):
    sql = f"""
        SELECT coalesce(action, 'Unknown'), count(*), count(DISTINCT patient_id)
        FROM {MESSAGES} GROUP BY ALL
    """
    assert_close_distinct_counts(stream_approx_patients(spark, data_dir), sql, data_dir)


def test_hll_sketch_is_compact_and_accurate_at_high_cardinality(spark):
    df = spark.range(500_000)
    sketch = build_hll_sketch("id")
    size_bytes, estimate = df.agg(length(sketch), hll_sketch_estimate(sketch)).first()
    assert size_bytes < 17_000
    assert estimate == pytest.approx(500_000, rel=0.03)


def test_wait_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    sql = f"""
        SELECT target, list(wait_seconds ORDER BY wait_seconds) FROM {timeline_steps_sql("action_name")}
        WHERE wait_seconds <= 86400 GROUP BY target
    """
    waits_by_action = dict(rows_of(run_sql(sql, data_dir)))
    result = rows_of(approx_wait_percentiles(spark, data_dir))
    assert {row[:2] for row in result} == {
        (action, len(w)) for action, w in waits_by_action.items()
    }
    for action, count, *estimates in result:
        assert estimates == sorted(estimates)
        waits = waits_by_action[action]
        for quantile, wait in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(bisect_left(waits, wait) + 1, bisect_right(waits, wait) + 1)
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_event_log_heavy_hitters_are_within_error_bounds(spark, data_dir):
    sql = """
        SELECT name, value, count(*)
        FROM (UNPIVOT raw_patient_events ON patient, action_name, org_resource) GROUP BY ALL
    """
    exact_counts = {row[:2]: row[2] for row in rows_of(run_sql(sql, data_dir))}
    ((total,),) = rows_of(run_sql("SELECT count(*) FROM raw_patient_events", data_dir))
    estimates = {row[:2]: row[2] for row in rows_of(approx_heavy_keys(spark, data_dir))}
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.008 * total
        assert abs(estimate - exact_counts[key]) <= 0.002 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    key = (
        when(bucket < 10, "")
        .when(bucket < 17, "too light")
        .when(bucket >= 500, F.hex("id"))
    )
    df = spark.range(0, 400_000, numPartitions=8).select(key.alias("key"))
    ((column, value, estimate),) = find_heavy_hitters(df).collect()
    assert (column, value) == ("key", "")
    assert estimate == pytest.approx(4_000, abs=400)


def test_resource_rank_approximates_converged_pagerank(spark, data_dir):
    edges = rows_of(run_sql(HANDOVERS, data_dir))
    nodes = sorted({node for edge in edges for node in edge[:2]})
    matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, handovers, *_ in edges:
        matrix[nodes.index(source), nodes.index(target)] = handovers
    matrix[matrix.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        scores = 0.15 / len(nodes) + 0.85 * scores @ (
            matrix / matrix.sum(axis=1, keepdims=True)
        )
    actual = dict(resource_rank(spark, data_dir).collect())
    assert actual == pytest.approx(dict(zip(nodes, scores)), rel=0.01)
