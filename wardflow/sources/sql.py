"""DuckDB SQL definitions of the source formats.

Each package's `sql` module builds on these subqueries to define simple reference queries, using
windows over entire keys and self-joins. The tests compare the Spark jobs against those queries.
"""

from __future__ import annotations

from wardflow.functions.csv_text import MISSING_TOKENS

_DATE = r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?/\d\d?/\d{4}"
_TIME_OF_DAY = r"(?:2[0-3]|[01]?\d):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
_TIMESTAMP = rf"^ *({_DATE})(?:[ T]({_TIME_OF_DAY})(?:Z|[+-]\d\d:\d\d)?)? *$"
_QUOTED = '(?:"(?:[^"]|"")*")?'
_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in ("", *MISSING_TOKENS))


def parse_timestamp_sql(text: str) -> str:
    """Return SQL that parses `text` as a timestamp, yielding null if it is invalid."""
    formats = "['%Y-%m-%d', '%m/%d/%Y', '%Y/%m/%d']"
    date_expr = (
        f"try_strptime(regexp_extract({text}, '{_TIMESTAMP}', 1), {formats})::DATE"
    )
    return f"({date_expr} + coalesce(nullif(regexp_extract({text}, '{_TIMESTAMP}', 2), ''), '0:00')::TIME)"


def split_csv_fields_sql(record: str) -> str:
    """Return SQL that splits a CSV `record` into a list of unquoted fields."""
    unquoted = """CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END"""
    return f"[{unquoted} FOR f IN regexp_extract_all({record} || ',', '({_QUOTED}[^,]*),', 1)]"


def null_if_missing_sql(field: str) -> str:
    """Return SQL that converts `field` to null if it is empty or a missing-value token."""
    return f"CASE WHEN {field} NOT IN ({_MISSING_TOKENS_SQL}) THEN {field} END"


def not_blank_sql(record: str) -> str:
    """Return a SQL predicate that checks whether `record` has any non-whitespace character."""
    return rf"regexp_matches({record}, '\S')"


def patient_mart_sql(events: str) -> str:
    """Return a query that aggregates the staged `events` into the patient mart."""
    return f"""
        SELECT patient_id, count(*) AS total_events, min(event_datetime) AS first_event_datetime,
               max(event_datetime) AS last_event_datetime
        FROM {events} GROUP BY patient_id
    """


def action_counts_sql(relation: str) -> str:
    """Return a query that counts the rows of `relation` per action."""
    return f"SELECT coalesce(action, 'Unknown') AS action, count(*) AS count FROM {relation} GROUP BY 1"


def _message_field_sql(key: str) -> str:
    json_args = f"""body, '$."{key}"'"""
    is_nan = f"json_type({json_args}) = 'DOUBLE' AND json_extract_string({json_args}) = 'NaN'"
    return (
        f"""CASE WHEN {is_nan} THEN '"NaN"' ELSE json_extract_string({json_args}) END"""
    )


EVENTS = """(
    SELECT patient AS patient_id, action_name AS event_name, org_resource AS resource,
           date_time AS event_datetime
    FROM raw_patient_events
)"""

LOADED_EVENTS = f"""(
    SELECT patient AS patient_id, action_name AS event_name, org_resource AS resource,
           {parse_timestamp_sql("date_time_text")} AS event_datetime, date_time_text, loaded_on
    FROM raw_event_loads
)"""

EXPORT_RECORDS = f"""(
    SELECT *, {split_csv_fields_sql("record_text")} AS fields
    FROM treatment_csv WHERE record_no <> 0 AND {not_blank_sql("record_text")}
)"""

EXPORT_BY_RECORD = f"""(
    SELECT {null_if_missing_sql("fields[1]")} AS patient,
           {null_if_missing_sql("fields[2]")} AS action_name,
           {null_if_missing_sql("fields[3]")} AS org_resource,
           {null_if_missing_sql("fields[4]")} AS date_time_text,
           {null_if_missing_sql("fields[5]")} AS note
    FROM {EXPORT_RECORDS}
)"""

EXPORT_BY_LINE = f"""(
    SELECT nullif(fields[1], '') AS patient, nullif(fields[2], '') AS action_name,
           nullif(fields[3], '') AS org_resource, nullif(fields[4], '') AS date_time_text
    FROM (
        SELECT {split_csv_fields_sql("line")} AS fields
        FROM (
            SELECT unnest(string_split(record_text, chr(10))) AS line
            FROM treatment_csv WHERE record_no <> 0
        )
        WHERE {not_blank_sql("line")}
    )
)"""

UPLOADS = rf"""(
    SELECT upload_id, coalesce({split_csv_fields_sql("records[1]")}, []) AS header, records[2:] AS records
    FROM (
        SELECT upload_id, [
            rtrim(r, chr(13) || chr(10))
            FOR r IN regexp_extract_all(
                ltrim(file_text, chr(65279)) || chr(10),
                '{_QUOTED}[^,\n]*(?:,{_QUOTED}[^,\n]*)*\n'
            )
            IF {not_blank_sql("r")}
        ] AS records
        FROM treatment_uploads
    )
)"""

MESSAGES = f"""(
    SELECT *, coalesce(nullif(patient, ''), nullif(patient_alt, '')) AS patient_id,
           {parse_timestamp_sql("date_time_text")} AS event_datetime
    FROM (
        SELECT topic_partition, topic_offset, broker_time, payload, decoded,
               body IS NOT NULL AS well_formed,
               {_message_field_sql("patient")} AS patient,
               {_message_field_sql("action")} AS action,
               {_message_field_sql("org:resource")} AS resource,
               {_message_field_sql("DateTime")} AS date_time_text,
               {_message_field_sql("Patient")} AS patient_alt,
               {_message_field_sql(" action")} AS action_alt
        FROM (
            SELECT *, CASE WHEN try(json_type(decoded)) = 'OBJECT' THEN decoded END AS body
            FROM (SELECT *, try(decode(payload)) AS decoded FROM patient_topic)
        )
    )
)"""


def timeline_steps_sql(label_col: str) -> str:
    """Return a subquery of each patient's numbered steps and predecessors, by time and `label_col`."""
    return f"""(
        SELECT patient, date_time, {label_col} AS target, lag({label_col}) OVER path AS source,
               row_number() OVER path AS step_no,
               (epoch_us(date_time) - epoch_us(lag(date_time) OVER path)) / 1e6 AS wait_seconds
        FROM raw_patient_events
        WHERE patient IS NOT NULL AND {label_col} IS NOT NULL AND date_time IS NOT NULL
        WINDOW path AS (PARTITION BY patient ORDER BY date_time, {label_col})
    )"""


TIMESTAMPED_EVENTS = "(SELECT * FROM raw_patient_events WHERE patient IS NOT NULL AND date_time IS NOT NULL)"
