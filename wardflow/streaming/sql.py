"""DuckDB reference queries that the tests use to verify the streaming jobs' final results."""

from __future__ import annotations

from wardflow.sources.sql import (
    EXPORT_BY_RECORD,
    MESSAGES,
    action_counts_sql,
    patient_mart_sql,
)

_ON_TIME_MESSAGES = f"""(
    SELECT * FROM {MESSAGES}
    WHERE event_datetime BETWEEN broker_time - INTERVAL 24 HOUR AND broker_time
)"""

PUBLISHED_MESSAGES = f"""
    SELECT json_object(
        'patient', patient, 'action', action_name, 'org:resource', org_resource,
        'DateTime', date_time_text, 'note', note
    )::VARCHAR AS payload, *
    FROM {EXPORT_BY_RECORD}
"""

PARSED_MESSAGES = f"""
    SELECT topic_partition, topic_offset, patient, action, resource, date_time_text, patient_alt
    FROM {MESSAGES}
"""

MESSAGE_LABELS = f"""
    SELECT topic_partition, topic_offset, coalesce(patient_id, 'Unknown') AS patient_label,
           coalesce(nullif(action, ''), nullif(action_alt, ''), 'Unknown') AS action_label
    FROM {MESSAGES}
"""

EXPORT_ACTION_COUNTS = action_counts_sql(
    f"(SELECT action_name AS action FROM {EXPORT_BY_RECORD})"
)

ACTION_COUNTS = action_counts_sql(MESSAGES)

DISTINCT_ACTION_COUNTS = action_counts_sql(
    f"(SELECT DISTINCT payload, action FROM {MESSAGES})"
)

MONTHLY_SNAPSHOTS = f"""
    SELECT arrival_month, coalesce(action, 'Unknown') AS action, count(*) AS count
    FROM (
        SELECT DISTINCT date_trunc('month', broker_time)::DATE AS arrival_month FROM patient_topic
    )
    JOIN {MESSAGES} ON broker_time < arrival_month + INTERVAL 1 MONTH
    GROUP BY 1, 2
"""

LANDED_EVENTS = f"""
    SELECT topic_partition, topic_offset, patient_id, action AS event_name, resource, event_datetime
    FROM {MESSAGES} WHERE well_formed
"""

PATIENT_SUMMARY = patient_mart_sql(MESSAGES)

ENRICHED_MESSAGES = f"""
    SELECT topic_partition, topic_offset, patient_id, CASE
        WHEN patient_id IS NULL THEN 'unidentified'
        WHEN events IS NULL THEN 'new'
        ELSE 'known' END AS patient_status, coalesce(events, 0) AS known_events, last_known_event
    FROM {MESSAGES} LEFT JOIN (
        SELECT patient AS patient_id, count(*) AS events, max(date_time) AS last_known_event
        FROM raw_patient_events GROUP BY patient
    ) USING (patient_id)
"""

HOURLY_ACTION_COUNTS = f"""
    SELECT date_trunc('hour', event_datetime) AS hour_start, coalesce(action, 'Unknown') AS action,
           count(*) AS count
    FROM {_ON_TIME_MESSAGES} GROUP BY 1, 2
"""

BUSY_WINDOWS = f"""
    SELECT resource, quarter - to_minutes(back) AS window_start, count(*) AS messages
    FROM (
        SELECT resource, time_bucket(INTERVAL 15 MINUTE, broker_time) AS quarter,
               unnest([0, 15, 30, 45]) AS back
        FROM {MESSAGES} WHERE resource <> ''
    )
    GROUP BY 1, 2 HAVING count(*) >= 3
"""

VISITS = f"""
    WITH moments AS (
        SELECT patient_id, event_datetime AS moment, count(*) AS events,
               lag(event_datetime) OVER (PARTITION BY patient_id ORDER BY event_datetime) AS before
        FROM {_ON_TIME_MESSAGES} WHERE patient_id IS NOT NULL GROUP BY patient_id, event_datetime
    ), numbered AS (
        SELECT *, count(*) FILTER (moment > before + INTERVAL 24 HOUR)
                  OVER (PARTITION BY patient_id ORDER BY moment) AS visit
        FROM moments
    )
    SELECT patient_id, min(moment) AS visit_start, max(moment) AS visit_end,
           sum(events)::BIGINT AS events
    FROM numbered GROUP BY patient_id, visit
"""

OVERDUE_LAB_RESULTS = f"""
    WITH messages AS {MESSAGES}
    SELECT topic_partition, topic_offset, patient_id, broker_time + INTERVAL 4 HOUR AS due_time
    FROM messages test
    WHERE action = 'Blood test' AND patient_id IS NOT NULL
      AND due_time < (SELECT max(broker_time) FROM patient_topic)
      AND NOT EXISTS (
        SELECT 1 FROM messages result
        WHERE result.action = 'Lab result' AND result.patient_id = test.patient_id
          AND result.broker_time BETWEEN test.broker_time AND test.broker_time + INTERVAL 4 HOUR
      )
"""
