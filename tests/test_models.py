"""Tests for model holdout selection, temporal leakage and metrics against baselines."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, when

from tests.comparing import assert_matches_sql, rows_of, run_sql
from tests.samples import create_events_df, make_path_events
from wardflow.models import forecast, next_action, queries, segments, visits
from wardflow.models.evaluation import get_score_table
from wardflow.pathways.sql import VISITS
from wardflow.sources.dataset import Dataset
from wardflow.sources.sql import timeline_steps_sql
from wardflow.sources.warehouse import Warehouse

STEPS_SQL = f"""(
    SELECT patient AS patient_id, step_no, target AS action, lead(target) OVER path AS actual_next,
           date_time, lead(date_time) OVER path AS next_time
    FROM {timeline_steps_sql("action_name")} WINDOW path AS (PARTITION BY patient ORDER BY step_no)
)"""
CASES_SQL = f"""(
    SELECT *, (SELECT min(action_name) FROM raw_patient_events
               WHERE patient = patient_id AND date_time = visit_start) AS first_action,
           (epoch_us(visit_end) - epoch_us(visit_start)) / 3.6e9 AS actual_hours,
           coalesce(lead(visit_start) OVER (PARTITION BY patient_id ORDER BY visit_no)
                    <= visit_end + INTERVAL 30 DAY, false) AS returned
    FROM ({VISITS})
)"""
DAILY_COUNTS_SQL = """(
    SELECT coalesce(action_name, 'Unknown') AS action, date_time::DATE AS event_day, count(*) AS n
    FROM raw_patient_events WHERE date_time IS NOT NULL GROUP BY ALL
)"""
HOLDOUT_SQL_BY_QUERY = {
    queries.predict_next_action: f"""
        SELECT patient_id, step_no, action, actual_next FROM {STEPS_SQL}
        WHERE date_time >= '2024-10-01' AND actual_next IS NOT NULL
    """,
    queries.predict_visit_length: f"""
        SELECT patient_id, visit_start, first_action, actual_hours FROM {CASES_SQL}
        WHERE visit_start >= '2024-10-01'
    """,
    queries.predict_return_visit: f"""
        SELECT patient_id, visit_start, visit_end, first_action, returned FROM {CASES_SQL}
        WHERE visit_end >= '2024-09-01' AND visit_end < '2024-12-01'
    """,
    queries.forecast_daily_events: f"""
        SELECT action, event_day AS forecast_day, coalesce(n, 0) AS actual_events
        FROM (
            SELECT DISTINCT action, DATE '2024-12-01' + unnest(range(14))::INT AS event_day
            FROM {DAILY_COUNTS_SQL} past WHERE past.event_day < '2024-12-01'
        )
        LEFT JOIN {DAILY_COUNTS_SQL} USING (action, event_day)
    """,
}


@pytest.fixture
def events(spark, medium_dir):
    return Dataset(spark, medium_dir).events()


def read_reported_score(warehouse, model_name):
    score = get_score_table(warehouse, model_name).read().first()
    return score["rows"], score["model"], score["baseline"]


def area_under_curve(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


@pytest.mark.parametrize(
    "query", HOLDOUT_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_every_holdout_row_gets_a_prediction(spark, data_dir, query):
    result = query(spark, data_dir).toArrow()
    assert_matches_sql(
        result.drop_columns(result.column_names[-1]),
        HOLDOUT_SQL_BY_QUERY[query],
        data_dir,
    )
    predictions = result.columns[-1].to_pylist()
    assert all(
        isinstance(pred, str) or 0 <= pred < float("inf") for pred in predictions
    )


def test_next_action_beats_most_frequent_successor_baseline(
    warehouse, events, medium_dir
):
    sql = f"""
        SELECT DISTINCT ON (action) action, actual_next FROM {STEPS_SQL} WHERE next_time < '2024-10-01'
        GROUP BY action, actual_next ORDER BY count(*) DESC, actual_next
    """
    top_successors = dict(rows_of(run_sql(sql, medium_dir)))
    rows = next_action.predict_next_action(
        warehouse, events, queries.HOLDOUT_START_DATE
    ).collect()
    accuracy = np.mean([row.predicted_next == row.actual_next for row in rows])
    baseline_accuracy = np.mean(
        [top_successors.get(row.action) == row.actual_next for row in rows]
    )
    assert accuracy > baseline_accuracy
    assert read_reported_score(warehouse, next_action.MODEL) == pytest.approx(
        (len(rows), accuracy, baseline_accuracy)
    )


def test_next_action_falls_back_to_an_action_seen_in_training(spark, warehouse):
    holdout_events = make_path_events("b", ["Triage", "Surgery"], datetime(2024, 11, 1))
    for training_events, expected in (
        (make_path_events("a", ["Consult"]), "Consult"),
        ([], None),
    ):
        events_df = create_events_df(spark, training_events + holdout_events)
        result = next_action.predict_next_action(
            warehouse, events_df, queries.HOLDOUT_START_DATE
        )
        assert result.collect() == [("b", 1, "Triage", "Surgery", expected)]


def test_visit_length_mae_is_comparable_to_median_baseline(
    warehouse, events, medium_dir
):
    training_clause = f"FROM {CASES_SQL} WHERE visit_end < '2024-09-30'"
    sql = f"SELECT first_action, median(actual_hours) {training_clause} GROUP BY 1"
    medians = dict(rows_of(run_sql(sql, medium_dir)))
    ((global_median,),) = rows_of(
        run_sql(f"SELECT median(actual_hours) {training_clause}", medium_dir)
    )
    rows = visits.predict_visit_length(
        warehouse, events, queries.HOLDOUT_START_DATE
    ).collect()
    mae = np.mean([abs(row.predicted_hours - row.actual_hours) for row in rows])
    baseline_mae = np.mean(
        [abs(medians.get(r.first_action, global_median) - r.actual_hours) for r in rows]
    )
    assert mae <= 1.03 * baseline_mae
    expected = pytest.approx((len(rows), mae, baseline_mae), rel=0.02)
    assert read_reported_score(warehouse, visits.LENGTH_MODEL) == expected


def test_return_visit_auc_beats_first_action_baseline(warehouse, events, medium_dir):
    training_clause = f"FROM {CASES_SQL} WHERE visit_end < '2024-08-01'"
    sql = f"SELECT first_action, avg(returned::INT) {training_clause} GROUP BY 1"
    rates = dict(rows_of(run_sql(sql, medium_dir)))
    ((global_rate,),) = rows_of(
        run_sql(f"SELECT avg(returned::INT) {training_clause}", medium_dir)
    )
    rows = visits.predict_return(
        warehouse, events, *queries.RETURN_HOLDOUT_PERIOD
    ).collect()
    labels = [row.returned for row in rows]
    auc = area_under_curve(labels, [row.return_chance for row in rows])
    baseline_auc = area_under_curve(
        labels, [rates.get(row.first_action, global_rate) for row in rows]
    )
    assert all(0 <= row.return_chance <= 1 for row in rows)
    assert auc > baseline_auc
    assert read_reported_score(warehouse, visits.RETURN_MODEL) == pytest.approx(
        (len(rows), auc, baseline_auc)
    )


def test_forecast_beats_weekday_mean_baseline(warehouse, events, medium_dir):
    daily_counts = {
        (action, day.toordinal()): n
        for action, day, n in rows_of(run_sql(DAILY_COUNTS_SQL, medium_dir))
    }

    def compute_weekday_mean(row):
        latest_day = (
            queries.FORECAST_START_DATE.toordinal() + (row.forecast_day.day - 1) % 7 - 7
        )
        return np.mean(
            [
                daily_counts.get((row.action, latest_day - 7 * week), 0)
                for week in range(8)
            ]
        )

    rows = forecast.forecast_daily_events(
        warehouse, events, queries.FORECAST_START_DATE
    ).collect()
    mae = np.mean([abs(row.predicted_events - row.actual_events) for row in rows])
    baseline_mae = np.mean(
        [abs(compute_weekday_mean(row) - row.actual_events) for row in rows]
    )
    assert mae < baseline_mae
    assert read_reported_score(warehouse, forecast.MODEL_NAME) == pytest.approx(
        (len(rows), mae, baseline_mae)
    )


@pytest.mark.parametrize(
    ("predict", "key"),
    [
        (next_action.predict_next_action, ["patient_id", "step_no"]),
        (visits.predict_visit_length, ["patient_id", "visit_start"]),
        (visits.predict_return, ["patient_id", "visit_start", "visit_end"]),
        (forecast.forecast_daily_events, ["action", "forecast_day"]),
    ],
)
def test_predictions_do_not_depend_on_future_events(spark, small_dir, predict, key):
    def collect_predictions(df):
        result = predict(Warehouse.scratch(spark), df, date(2024, 9, 1))
        return {
            row[:-1]: row[-1]
            for row in rows_of(result.select(*key, result.columns[-1]))
        }

    events_df = Dataset(spark, small_dir).events()
    full_preds = collect_predictions(events_df)
    truncated_preds = collect_predictions(
        events_df.where(col("event_datetime").cast("date") < date(2024, 9, 10))
    )
    common_keys = truncated_preds.keys() & full_preds.keys()
    assert len(common_keys) > 5
    assert {k: truncated_preds[k] for k in common_keys} == {
        k: full_preds[k] for k in common_keys
    }


def test_segmentation_finds_compact_clusters_and_writes_profiles(warehouse, events):
    labels = (
        segments.segment_patients(warehouse, events).toPandas().set_index("patient_id")
    )
    events_pdf = events.select("patient_id", "event_name").toPandas()
    counts = events_pdf.value_counts().unstack(fill_value=0).loc[labels.index]
    assert len(labels) == events_pdf.dropna().patient_id.nunique()
    assert (labels.events == counts.sum(axis=1)).all()

    profiles = counts.div(labels.events, axis=0)
    centroids = profiles.groupby(labels.segment).mean()
    assert list(centroids.index) == list(range(6))
    sq_distances = ((profiles.values[:, None] - centroids.values[None]) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(labels)), labels.segment]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.75 * ((profiles - profiles.mean()) ** 2).values.sum()
    )

    sizes = labels.segment.value_counts()
    for segment, size, action, share in (
        warehouse.mart(segments.PROFILES_TABLE).read().collect()
    ):
        assert (size, share) == pytest.approx(
            (sizes[segment], centroids.loc[segment, action])
        )


def test_segmentation_separates_high_dimensional_profiles(spark, warehouse):
    patient = col("id") % 24
    step = floor(col("id") / 24)
    action = when(step < 5_000, step).otherwise(-1 - patient % 6)
    events_df = spark.range(24 * 7_000).select(
        patient.alias("patient_id"), action.alias("event_name")
    )
    labels = segments.segment_patients(warehouse, events_df).collect()
    assert len({(row.patient_id % 6, row.segment) for row in labels}) == 6
    assert len({row.segment for row in labels}) == 6
    features = (
        segments._build_patient_features(events_df.groupBy(events_df.columns).count())
        .first()
        .features
    )
    assert features.size == 5_006 and features.numNonzeros() == 5_001


def test_identical_profiles_share_a_segment(spark, warehouse):
    paths = {"a": "xy", "b": "xxyy", "": "z", "c": "zzz", "d": "uvw"}
    rows = [
        event
        for patient, path in paths.items()
        for event in make_path_events(patient, path)
    ]
    rows += [(None, "x", None, None), ("e", None, None, None)]
    result = segments.segment_patients(warehouse, create_events_df(spark, rows))
    labels = dict(result.drop("events").collect())
    assert labels.keys() == paths.keys()
    assert labels["a"] == labels["b"] != labels[""] == labels["c"] != labels["d"]
