"""DuckDB reference queries that the tests compare the load plans' output against."""

from __future__ import annotations

from wardflow.sources.sql import (
    EVENTS,
    EXPORT_BY_LINE,
    EXPORT_BY_RECORD,
    LOADED_EVENTS,
    UPLOADS,
    split_csv_fields_sql,
    patient_mart_sql,
    parse_timestamp_sql,
)

_STAGED = f"SELECT patient AS patient_id, {parse_timestamp_sql('date_time_text')} AS event_datetime"

MART_OF_EXPORT_RECORDS = patient_mart_sql(f"({_STAGED} FROM {EXPORT_BY_RECORD})")

MART_OF_EXPORT_LINES = patient_mart_sql(f"({_STAGED} FROM {EXPORT_BY_LINE})")

STAGED_LOADS = (
    f"SELECT patient_id, event_name, resource, event_datetime FROM {LOADED_EVENTS}"
)

MART_OF_LOADS = patient_mart_sql(LOADED_EVENTS)

MART_OF_HISTORY_AND_LOADS = patient_mart_sql(
    f"(SELECT * FROM {EVENTS} UNION ALL {STAGED_LOADS})"
)

APPENDED_COUNTS = """
    SELECT loaded_on, count(*) AS rows_loaded,
           (sum(count(*)) OVER (ORDER BY loaded_on))::BIGINT AS rows_in_table
    FROM raw_event_loads GROUP BY loaded_on
"""

STRICT_REFRESHES = f"""
    WITH loads AS (
        SELECT loaded_on, count(*) AS rows_loaded,
               count(date_time_text) - count(event_datetime) AS unreadable_times,
               count(DISTINCT [patient_id]) AS patients
        FROM {LOADED_EVENTS} GROUP BY loaded_on
    )
    SELECT loads.* EXCLUDE (patients), loads.unreadable_times = 0 AS published,
           mart.loaded_on AS mart_loaded_on, mart.patients AS mart_patients
    FROM loads ASOF LEFT JOIN (SELECT * FROM loads WHERE unreadable_times = 0) mart
        ON loads.loaded_on >= mart.loaded_on
"""

MART_VERSIONS = f"""
    SELECT patient_id, loaded_on AS valid_from, lead(loaded_on) OVER versions AS valid_to,
           (sum(count(*)) OVER versions)::BIGINT AS total_events,
           min(min(event_datetime)) OVER versions AS first_event_datetime,
           max(max(event_datetime)) OVER versions AS last_event_datetime
    FROM {LOADED_EVENTS} GROUP BY patient_id, loaded_on
    WINDOW versions AS (PARTITION BY patient_id ORDER BY loaded_on)
"""

NEW_EVENTS = f"""
    SELECT patient_id, event_name, resource, event_datetime, min(loaded_on) AS loaded_on
    FROM {LOADED_EVENTS} loaded
    WHERE NOT EXISTS (
        SELECT 1 FROM raw_patient_events known
        WHERE known.patient IS NOT DISTINCT FROM loaded.patient_id
          AND known.action_name IS NOT DISTINCT FROM loaded.event_name
          AND known.org_resource IS NOT DISTINCT FROM loaded.resource
          AND known.date_time IS NOT DISTINCT FROM loaded.event_datetime
    )
    GROUP BY ALL
"""

MONTH_SIZES = f"""
    SELECT date_trunc('month', event_datetime)::DATE AS event_month,
           count(*) - count(loaded_on) AS rows_before, count(loaded_on) AS rows_added,
           count(*) AS rows_after
    FROM (SELECT * FROM {EVENTS} UNION ALL BY NAME SELECT * FROM {LOADED_EVENTS})
    GROUP BY 1
"""

DUPLICATE_EVENTS = """
    SELECT patient, action_name, org_resource, date_time, count(*) AS copies
    FROM raw_patient_events GROUP BY ALL HAVING count(*) > 1
"""

UPLOADED_EVENTS = f"""
    SELECT upload_id,
           nullif(fields[list_position(names, 'patient')], '') AS patient,
           nullif(fields[list_position(names, 'action')], '') AS action_name,
           nullif(fields[list_position(names, 'org:resource')], '') AS org_resource,
           nullif(fields[list_position(names, 'datetime')], '') AS date_time_text
    FROM (
        SELECT upload_id, [lower(trim(h, ' ')) FOR h IN header] AS names,
               {split_csv_fields_sql("record")} AS fields
        FROM (SELECT upload_id, header, unnest(records) AS record FROM {UPLOADS})
    )
    WHERE list_sort([n FOR n IN names IF n IN ('patient', 'action', 'org:resource', 'datetime')])
          = ['action', 'datetime', 'org:resource', 'patient']
"""
