"""DuckDB reference queries used to test the network analyses."""

from __future__ import annotations

from wardflow.sources.sql import TIMESTAMPED_EVENTS, timeline_steps_sql

_STEPS = timeline_steps_sql("org_resource")
_HANDOVERS = f"(SELECT * FROM {_STEPS} WHERE source <> target)"

HANDOVERS = f"""
    SELECT source AS from_resource, target AS to_resource, count(*) AS handovers,
           count(DISTINCT patient) AS patients, avg(wait_seconds) AS mean_wait_seconds
    FROM {_HANDOVERS} GROUP BY source, target
"""

CARE_TEAMS = f"""
    WITH RECURSIVE pairs AS (
        SELECT one, other, count(*) AS times
        FROM (
            SELECT source AS one, target AS other FROM {_HANDOVERS}
            UNION ALL SELECT target, source FROM {_HANDOVERS}
        )
        GROUP BY ALL
    ), links AS (
        SELECT one, other FROM pairs
        QUALIFY 20 * times >= sum(times) OVER (PARTITION BY one)
            AND 20 * times >= sum(times) OVER (PARTITION BY other)
    ), reach (resource, member) AS (
        SELECT target, target FROM {_STEPS}
        UNION SELECT resource, other FROM reach JOIN links ON member = one
    )
    SELECT resource, min(member) AS team, count(*) AS team_size FROM reach GROUP BY resource
"""

CONTACT_HOPS = f"""
    WITH RECURSIVE presence AS (
        SELECT DISTINCT patient, org_resource, date_trunc('hour', date_time) AS clock_hour
        FROM {TIMESTAMPED_EVENTS} WHERE org_resource IS NOT NULL
    ), contacts AS (
        SELECT DISTINCT one.patient AS one, other.patient AS other
        FROM presence one JOIN presence other USING (org_resource, clock_hour)
    ), reach (patient_id, hops) USING KEY (patient_id) AS (
        SELECT DISTINCT patient, 0 FROM raw_patient_events
        WHERE action_name = 'Isolation' AND patient IS NOT NULL
        UNION ALL
        SELECT DISTINCT other, hops + 1 FROM reach JOIN contacts ON patient_id = one
        WHERE other NOT IN (SELECT patient_id FROM recurring.reach)
    )
    SELECT * FROM reach
"""
