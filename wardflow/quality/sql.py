"""DuckDB reference queries that give the tests expected results for the quality checks."""

from __future__ import annotations

from wardflow.sources.sql import (
    EVENTS,
    EXPORT_BY_LINE,
    EXPORT_BY_RECORD,
    EXPORT_RECORDS,
    LOADED_EVENTS,
    MESSAGES,
    UPLOADS,
    split_csv_fields_sql,
    parse_timestamp_sql,
    null_if_missing_sql,
)

_REQUIRED = "['patient', 'action', 'org:resource', 'DateTime']"
_MATCHES = "len([h FOR h IN header IF lower(trim(h, ' ')) = lower(name)])"

SCHEMA_DRIFT = f"""
    SELECT upload_id,
           [name FOR name IN {_REQUIRED} IF {_MATCHES} = 0] AS missing_columns,
           [name FOR name IN {_REQUIRED} IF {_MATCHES} > 1] AS repeated_columns,
           [h FOR h IN header
            IF lower(trim(h, ' ')) NOT IN ('patient', 'action', 'org:resource', 'datetime')
           ] AS extra_columns,
           len(uploads.records) AS records,
           len(missing_columns) + len(repeated_columns) = 0 AS loadable
    FROM {UPLOADS} uploads
"""

COLUMN_TYPES = rf"""
    WITH names AS (
        SELECT upload_id, generate_subscripts(header, 1)::INT AS column_no,
               unnest(header) AS column_name
        FROM {UPLOADS}
    ), cells AS (
        SELECT upload_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
        FROM (
            SELECT upload_id, {split_csv_fields_sql("record")} AS fields
            FROM (SELECT upload_id, unnest(records) AS record FROM {UPLOADS})
        )
    ), filled AS (
        SELECT upload_id, column_no, trim(field, ' ') AS v,
               regexp_matches(v, '^\d\d\d\d-\d\d-\d\d') AND try_cast(v[:10] AS DATE) IS NOT NULL
               AS dated
        FROM cells WHERE field <> ''
    )
    SELECT upload_id, names.column_no, column_name, count(v) AS filled_values, CASE
        WHEN bool_and(regexp_full_match(v, '[+-]?\d{{1,18}}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(v, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'double'
        WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(dated AND len(v) = 10) THEN 'date'
        WHEN bool_and(dated AND regexp_full_match(
            v[11:], '([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?'
        )) THEN 'timestamp'
        ELSE 'string' END AS inferred_type
    FROM names LEFT JOIN filled USING (upload_id, column_no)
    GROUP BY ALL
"""

INVALID_RECORDS = f"""
    SELECT file_id, record_no, record_text, CASE
        WHEN len(fields) < 5 THEN 'too_few_fields'
        WHEN len(fields) > 5 THEN 'too_many_fields'
        WHEN time_text IS NOT NULL AND {parse_timestamp_sql("time_text")} IS NULL THEN 'unreadable_time'
        END AS reason
    FROM (SELECT *, {null_if_missing_sql("fields[4]")} AS time_text FROM {EXPORT_RECORDS})
    WHERE reason IS NOT NULL
"""

LOADER_DIFFERENCES = f"""
    SELECT coalesce(by_record.patient, by_line.patient) AS patient_id,
           coalesce(by_record.n, 0) AS record_events, coalesce(by_line.n, 0) AS line_events
    FROM (SELECT patient, count(*) AS n FROM {EXPORT_BY_RECORD} GROUP BY 1) by_record
    FULL JOIN (SELECT patient, count(*) AS n FROM {EXPORT_BY_LINE} GROUP BY 1) by_line
        ON by_record.patient IS NOT DISTINCT FROM by_line.patient
    WHERE record_events <> line_events
"""

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
           count(*) FILTER ({name} = '') AS empty_rows,
           count(*) FILTER ({name} LIKE ' %' OR {name} LIKE '% ') AS padded_rows,
           count(DISTINCT {name}) AS distinct_values, max(length({name})) AS max_length,
           (SELECT {name} FROM raw_event_loads WHERE {name} IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_value
    FROM raw_event_loads
    """ for name in ("patient", "action_name", "org_resource", "date_time_text", "note")
)

LOAD_QUALITY = f"""
    SELECT loaded_on, count(*) AS rows_loaded,
           count(*) FILTER (coalesce(patient_id, '') = '') AS no_patient,
           count(*) FILTER (coalesce(event_name, '') = '') AS no_action,
           count(*) - count(date_time_text) AS no_time,
           count(date_time_text) - count(event_datetime) AS unreadable_times,
           count(*) FILTER (event_datetime::DATE > loaded_on) AS future_rows,
           count(*) FILTER (event_datetime::DATE < loaded_on - 7) AS late_rows,
           max(event_datetime) FILTER (event_datetime::DATE <= loaded_on) AS newest_event
    FROM {LOADED_EVENTS} GROUP BY loaded_on
"""

LOAD_OVERLAP = f"""
    SELECT loaded_on, count(*) AS rows_loaded,
           count(*) FILTER (NOT stored AND delivery = 1) AS new_events,
           count(*) FILTER (NOT stored AND delivery > 1 AND load_rank = 1) AS repeated_in_load,
           count(*) FILTER (NOT stored AND load_rank > 1) AS in_earlier_load,
           count(*) FILTER (stored) AS in_history
    FROM (
        SELECT loaded_on, row_number() OVER event AS delivery, rank() OVER event AS load_rank,
               EXISTS (
                   SELECT 1 FROM {EVENTS} known
                   WHERE known.patient_id IS NOT DISTINCT FROM loaded.patient_id
                     AND known.event_name IS NOT DISTINCT FROM loaded.event_name
                     AND known.resource IS NOT DISTINCT FROM loaded.resource
                     AND known.event_datetime IS NOT DISTINCT FROM loaded.event_datetime
               ) AS stored
        FROM {LOADED_EVENTS} loaded
        WINDOW event AS (
            PARTITION BY patient_id, event_name, resource, event_datetime ORDER BY loaded_on
        )
    )
    GROUP BY loaded_on
"""

SPELLING_VARIANTS = """
    SELECT action_name, events,
           first_value(action_name) OVER (PARTITION BY plain ORDER BY events DESC, action_name)
           AS canonical_action,
           (sum(events) OVER (PARTITION BY plain))::BIGINT AS canonical_events
    FROM (
        SELECT action_name, count(*) AS events, translate(
            regexp_replace(trim(action_name, ' '), ' +', ' ', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS plain
        FROM raw_patient_events WHERE action_name IS NOT NULL GROUP BY action_name
    )
"""

RECONCILIATION = f"""
    WITH topic AS (SELECT patient_id, action, resource, event_datetime FROM {MESSAGES}),
    outcomes AS (
        SELECT event_datetime, 'both' AS route FROM ({EVENTS} INTERSECT ALL FROM topic)
        UNION ALL SELECT event_datetime, 'raw' FROM ({EVENTS} EXCEPT ALL FROM topic)
        UNION ALL SELECT event_datetime, 'topic' FROM (FROM topic EXCEPT ALL {EVENTS})
    )
    SELECT event_datetime::DATE AS event_day, count(*) FILTER (route = 'both') AS matched,
           count(*) FILTER (route = 'raw') AS only_raw,
           count(*) FILTER (route = 'topic') AS only_topic
    FROM outcomes GROUP BY 1
"""

OFFSET_GAPS = """
    SELECT topic_partition, lag(topic_offset) OVER log + 1 AS first_missing,
           topic_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_messages,
           lag(broker_time) OVER log AS time_before, broker_time AS time_after
    FROM patient_topic
    WINDOW log AS (PARTITION BY topic_partition ORDER BY topic_offset)
    QUALIFY missing_messages > 0
"""

DELAY_BANDS = f"""
    SELECT broker_time::DATE AS arrival_day, CASE
        WHEN event_datetime IS NULL THEN 'untimed'
        WHEN broker_time < event_datetime THEN 'early'
        WHEN broker_time <= event_datetime + INTERVAL 1 MINUTE THEN 'minute'
        WHEN broker_time <= event_datetime + INTERVAL 1 HOUR THEN 'hour'
        WHEN broker_time <= event_datetime + INTERVAL 24 HOUR THEN 'day'
        ELSE 'later' END AS delay_band, count(*) AS messages
    FROM {MESSAGES} GROUP BY ALL
"""

DEAD_LETTERS = rf"""
    SELECT broker_time::DATE AS arrival_day, CASE
        WHEN payload IS NULL THEN 'null'
        WHEN decoded IS NULL THEN 'not_utf8'
        WHEN decoded = '' THEN 'empty'
        WHEN regexp_matches(decoded, '^\s*[{{]') THEN 'broken_object'
        ELSE 'not_an_object' END AS fault,
        count(*) AS messages, min(topic_partition) AS example_partition,
        first(topic_offset ORDER BY topic_partition, topic_offset) AS example_offset
    FROM {MESSAGES} WHERE NOT well_formed GROUP BY 1, 2
"""

MESSAGE_KEYS = f"""
    SELECT message_key, count(*) AS messages, min(broker_time) AS first_seen,
           max(broker_time) AS last_seen,
           message_key IN ('patient', 'action', 'org:resource', 'DateTime', 'Patient') AS in_schema
    FROM (
        SELECT broker_time, unnest(list_distinct(json_keys(decoded))) AS message_key
        FROM {MESSAGES} WHERE well_formed
    )
    GROUP BY message_key
"""
