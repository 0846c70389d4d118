"""DuckDB reference queries that the tests compare the pathway analyses against."""

from __future__ import annotations

from wardflow.sources.sql import TIMESTAMPED_EVENTS, timeline_steps_sql

_STEPS = timeline_steps_sql("action_name")
_TRANSITIONS = f"(SELECT * FROM {_STEPS} WHERE source IS NOT NULL)"


def _action_times_sql(action: str) -> str:
    return f"(SELECT DISTINCT patient, date_time FROM {TIMESTAMPED_EVENTS} WHERE action_name = '{action}')"


def _next_stage_sql(stage: str, action: str) -> str:
    return f"""(
        SELECT patient, entered, min(date_time) AS reached
        FROM {stage} JOIN {_action_times_sql(action)} USING (patient)
        WHERE date_time > {stage}.reached GROUP BY ALL
    )"""


def _frequent_patterns_sql(matches: str) -> str:
    return f"""(
        SELECT * FROM ({matches})
        QUALIFY 10 * count(*) OVER (PARTITION BY pattern) >= (SELECT n FROM everyone)
    )"""


def _extend_patterns_sql(matches: str) -> str:
    return _frequent_patterns_sql(f"""
        SELECT patient, list_append({matches}.pattern, target) AS pattern, min(date_time) AS done
        FROM {matches} JOIN steps USING (patient) WHERE date_time > {matches}.done GROUP BY 1, 2
    """)


VISITS = f"""
    WITH moments AS (
        SELECT *, lag(date_time) OVER (PARTITION BY patient ORDER BY date_time) AS before
        FROM (SELECT DISTINCT patient, date_time FROM {TIMESTAMPED_EVENTS})
    ), numbered AS (
        SELECT patient, date_time,
               count(*) FILTER (before IS NULL OR date_time > before + INTERVAL 24 HOUR)
               OVER (PARTITION BY patient ORDER BY date_time) AS visit_no
        FROM moments
    )
    SELECT patient AS patient_id, visit_no, min(date_time) AS visit_start,
           max(date_time) AS visit_end, count(*) AS events,
           count(DISTINCT action_name) AS distinct_actions
    FROM {TIMESTAMPED_EVENTS} JOIN numbered USING (patient, date_time) GROUP BY 1, 2
"""

ACTION_TRANSITIONS = f"""
    SELECT source AS from_action, target AS to_action, count(*) AS transitions,
           count(DISTINCT patient) AS patients,
           count(*) / sum(count(*)) OVER (PARTITION BY source) AS share,
           avg(wait_seconds) AS mean_wait_seconds
    FROM {_TRANSITIONS} GROUP BY source, target
"""

PATH_SURPRISE = f"""
    SELECT patient AS patient_id, count(*) AS transitions, avg(-ln(chance)) AS surprise,
           min(chance) AS lowest_chance
    FROM (
        SELECT patient, count(*) OVER (PARTITION BY source, target)
                        / count(*) OVER (PARTITION BY source) AS chance
        FROM {_TRANSITIONS}
    )
    GROUP BY patient
"""

PATH_VARIANTS = f"""
    SELECT min(patient) AS first_patient, len(actions) AS path_length, count(*) AS patients,
           CASE WHEN len(actions) <= 100 THEN actions END AS path
    FROM (SELECT patient, list(target ORDER BY step_no) AS actions FROM {_STEPS} GROUP BY patient)
    GROUP BY actions
"""

FREQUENT_SEQUENCES = f"""
    WITH steps AS {_STEPS},
    everyone AS (SELECT count(DISTINCT patient) AS n FROM steps),
    starts AS (SELECT patient, [target] AS pattern, min(date_time) AS done FROM steps GROUP BY ALL),
    ones AS {_frequent_patterns_sql("FROM starts")},
    twos AS {_extend_patterns_sql("ones")},
    threes AS {_extend_patterns_sql("twos")},
    fours AS {_extend_patterns_sql("threes")}
    SELECT pattern, count(*) AS patients, count(*) / (SELECT n FROM everyone) AS support
    FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY pattern
"""

INPATIENT_STAYS = f"""
    SELECT admission.patient AS patient_id, admission.date_time AS admission_time, CASE
        WHEN discharge.date_time <= coalesce(again, discharge.date_time) THEN 'discharged'
        WHEN again IS NOT NULL THEN 'admitted_again'
        ELSE 'open' END AS outcome,
        CASE WHEN outcome = 'discharged' THEN discharge.date_time END AS discharge_time,
        (epoch_us(discharge_time) - epoch_us(admission_time)) / 3.6e9 AS stay_hours
    FROM (
        SELECT *, lead(date_time) OVER (PARTITION BY patient ORDER BY date_time) AS again
        FROM {_action_times_sql("Admission")}
    ) admission
    ASOF LEFT JOIN {_action_times_sql("Discharge")} discharge
        ON admission.patient = discharge.patient AND admission.date_time < discharge.date_time
"""

READMISSION_RATE = f"""
    SELECT date_trunc('month', date_time)::DATE AS discharge_month, count(*) AS discharges,
           count(*) FILTER (came_back) AS readmitted, readmitted / discharges AS rate
    FROM (
        SELECT date_time, EXISTS (
            SELECT 1 FROM {_action_times_sql("Admission")} admission
            WHERE admission.patient = discharge.patient
              AND admission.date_time > discharge.date_time
              AND admission.date_time <= discharge.date_time + INTERVAL 30 DAY
        ) AS came_back
        FROM {_action_times_sql("Discharge")} discharge
    )
    GROUP BY 1
"""

FUNNEL = f"""
    WITH consulted AS (
        SELECT patient, min(date_time) AS entered, min(date_time) AS reached
        FROM {_action_times_sql("Consult")} GROUP BY patient
    ),
    admitted AS {_next_stage_sql("consulted", "Admission")},
    operated AS {_next_stage_sql("admitted", "Surgery")},
    discharged AS {_next_stage_sql("operated", "Discharge")},
    arrivals AS (
        SELECT 1 AS stage_no, * FROM consulted UNION ALL SELECT 2, * FROM admitted
        UNION ALL SELECT 3, * FROM operated UNION ALL SELECT 4, * FROM discharged
    )
    SELECT stage_no, action, count(patient) AS patients,
           avg((epoch_us(reached) - epoch_us(entered)) / 3.6e9) AS mean_hours
    FROM (VALUES (1, 'Consult'), (2, 'Admission'), (3, 'Surgery'), (4, 'Discharge'))
        stages (stage_no, action)
    LEFT JOIN arrivals USING (stage_no) GROUP BY stage_no, action
"""

LAST_TEST_BEFORE_SURGERY = f"""
    SELECT DISTINCT ON (surgery.patient, surgery.date_time)
           surgery.patient AS patient_id, surgery.date_time AS surgery_time,
           test.date_time AS test_time, test.org_resource AS test_resource,
           (epoch_us(surgery.date_time) - epoch_us(test.date_time)) / 3.6e9 AS hours_before
    FROM {_action_times_sql("Surgery")} surgery
    LEFT JOIN (SELECT * FROM {TIMESTAMPED_EVENTS} WHERE action_name = 'Blood test') test
        ON test.patient = surgery.patient AND test.date_time <= surgery.date_time
    ORDER BY test.date_time DESC, test.org_resource DESC NULLS LAST
"""
