"""DuckDB reference queries that the tests compare the dashboard tables against."""

from __future__ import annotations

from wardflow.sources.sql import (
    EVENTS,
    TIMESTAMPED_EVENTS,
    action_counts_sql,
    patient_mart_sql,
)

_PATIENT_SPANS = f"(SELECT min(date_time) AS first, max(date_time) AS last FROM {TIMESTAMPED_EVENTS} GROUP BY patient)"

PATIENT_SUMMARY = patient_mart_sql(EVENTS)

ACTION_COUNTS = action_counts_sql(
    "(SELECT action_name AS action FROM raw_patient_events)"
)

VISIT_OVERVIEW = f"""
    SELECT total_events, count(*) AS patients, min(first_event_datetime) AS earliest_event,
           max(last_event_datetime) AS latest_event
    FROM ({PATIENT_SUMMARY}) GROUP BY total_events
"""

CENSUS = f"""
    SELECT census_day, count(*) FILTER (first::DATE = census_day) AS started,
           count(*) FILTER (last::DATE = census_day) AS ended, count(*) AS in_care
    FROM (SELECT DISTINCT unnest([first::DATE, last::DATE]) AS census_day FROM {_PATIENT_SPANS})
    JOIN {_PATIENT_SPANS} ON census_day BETWEEN first::DATE AND last::DATE
    GROUP BY census_day
"""

TREATMENT_SPANS = f"""
    SELECT date_trunc('month', first)::DATE AS first_month, count(*) AS patients,
           avg(span) AS mean_hours, quantile_cont(span, 0.5) AS median_hours,
           quantile_cont(span, 0.9) AS p90_hours
    FROM (SELECT first, (epoch_us(last) - epoch_us(first)) / 3.6e9 AS span FROM {_PATIENT_SPANS})
    GROUP BY 1
"""

LATEST_STATUS = """
    SELECT DISTINCT ON (patient) patient AS patient_id, date_time AS last_event_datetime,
           action_name AS last_action, org_resource AS last_resource
    FROM raw_patient_events
    ORDER BY date_time DESC NULLS LAST, action_name DESC NULLS LAST, org_resource DESC NULLS LAST
"""

TOP_PATIENTS = f"""
    SELECT event_month,
           (row_number() OVER (PARTITION BY event_month ORDER BY events DESC, patient))::INT
           AS place,
           patient AS patient_id, events,
           events / sum(events) OVER (PARTITION BY event_month) AS share
    FROM (
        SELECT date_trunc('month', date_time)::DATE AS event_month, patient, count(*) AS events
        FROM {TIMESTAMPED_EVENTS} GROUP BY ALL
    )
    QUALIFY place <= 10
"""

DAILY_ACTIVITY = """
    SELECT date_time::DATE AS event_day, count(*) AS events, count(DISTINCT patient) AS patients,
           count(DISTINCT patient) FILTER (date_time = first) AS new_patients
    FROM (SELECT *, min(date_time) OVER (PARTITION BY patient) AS first FROM raw_patient_events)
    WHERE date_time IS NOT NULL GROUP BY 1
"""

ROLLING_PATIENTS = f"""
    SELECT event_day, count(DISTINCT patient) FILTER (seen > event_day - 7) AS patients_7d,
           count(DISTINCT patient) AS patients_30d
    FROM (SELECT DISTINCT date_time::DATE AS event_day FROM {TIMESTAMPED_EVENTS})
    JOIN (SELECT DISTINCT patient, date_time::DATE AS seen FROM {TIMESTAMPED_EVENTS})
        ON seen BETWEEN event_day - 29 AND event_day
    GROUP BY event_day
"""

COHORT_RETENTION = f"""
    WITH cohorts AS (
        SELECT patient, date_trunc('month', min(date_time))::DATE AS cohort_month
        FROM {TIMESTAMPED_EVENTS} GROUP BY patient
    )
    SELECT cohort_month, date_diff('month', cohort_month, date_time::DATE)::INT AS months_since,
           count(DISTINCT patient) AS patients, cohort_size,
           patients / cohort_size AS retained_share
    FROM {TIMESTAMPED_EVENTS} JOIN cohorts USING (patient)
    JOIN (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1) USING (cohort_month)
    GROUP BY cohort_month, months_since, cohort_size
"""

WEEKDAY_HOUR_LOAD = """
    SELECT isodow(date_time)::INT AS weekday, hour(date_time)::INT AS hour_of_day,
           count(*) AS events, count(DISTINCT patient) AS patients, max(that_hour) AS peak_events,
           first(date_time::DATE ORDER BY that_hour DESC, date_time) AS peak_day
    FROM (
        SELECT *, count(*) OVER (PARTITION BY date_trunc('hour', date_time)) AS that_hour
        FROM raw_patient_events WHERE date_time IS NOT NULL
    )
    GROUP BY 1, 2
"""

RESOURCE_WORKLOAD = """
    SELECT org_resource AS resource, count(*) AS events, count(DISTINCT patient) AS patients,
           count(DISTINCT date_time::DATE) AS active_days, max(next_hour) AS peak_hour_events
    FROM (
        SELECT *, count(date_time) OVER (
            PARTITION BY org_resource ORDER BY epoch_us(date_time)
            RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING
        ) AS next_hour
        FROM raw_patient_events WHERE org_resource IS NOT NULL
    )
    GROUP BY 1
"""

ACTIVITY_CUBE = """
    SELECT grouping(event_month, action, resource)::INT AS rolled_up, event_month, action, resource,
           count(*) AS events, count(DISTINCT patient) AS patients
    FROM (
        SELECT date_trunc('month', date_time)::DATE AS event_month,
               coalesce(action_name, 'Unknown') AS action, org_resource AS resource, patient
        FROM raw_patient_events
    )
    GROUP BY CUBE (event_month, action, resource) HAVING count(*) > 0
"""
