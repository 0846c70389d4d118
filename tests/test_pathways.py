"""Tests for visit sessionization, sequence mining and process discovery on event logs with known results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id

from tests.comparing import rows_of
from tests.samples import DAY, HOUR, NOON, create_events_df, make_path_events
from wardflow.operators import skew, timelines
from wardflow.pathways import process_model, queries, sequences
from wardflow.pathways.sequences import frequent_sequences


@pytest.fixture
def stored_rows(spark, monkeypatch):
    """Record the row count of each Parquet table written during the test."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


@pytest.mark.parametrize("setting", ["spark", "as_if_large"])
def test_frequent_sequences_match_brute_force(spark, request, setting):
    request.getfixturevalue(setting)
    rng = random.Random(11)
    lengths = {f"p{n}": rng.randint(1, 22) for n in range(30)}
    paths = {
        patient: sorted(
            (rng.randrange(12), rng.choice("aabbcd")) for _ in range(length)
        )
        for patient, length in lengths.items()
    }
    paths["p0"] = [(0, "rare")]
    support = Counter(
        pattern
        for path in paths.values()
        for pattern in {
            tuple(action for _, action in subsequence)
            for length in (2, 3, 4)
            for subsequence in combinations(path, length)
            if all(first[0] < second[0] for first, second in pairwise(subsequence))
        }
    )
    events = [
        (patient, a, None, NOON + hour * HOUR)
        for patient, path in paths.items()
        for hour, a in path
    ]
    actual = frequent_sequences(
        create_events_df(spark, events), Fraction(1, 10)
    ).collect()
    assert {tuple(row.pattern): row.patients for row in actual} == {
        pattern: patient_count
        for pattern, patient_count in support.items()
        if patient_count >= 3
    }
    assert all(row.support == row.patients / 30 for row in actual)


def test_simultaneous_actions_do_not_form_a_sequence(spark):
    patient_times = [
        (f"p{n}", NOON + hour * HOUR) for n in range(200) for hour in (0, 1)
    ]
    events = [
        (patient, f"action {n}", None, time)
        for patient, time in patient_times
        for n in range(29)
    ]
    actual = frequent_sequences(create_events_df(spark, events)).collect()
    assert Counter((len(row.pattern), row.patients) for row in actual) == {
        (2, 200): 29 * 29
    }


def test_sequence_mining_materializes_no_table_larger_than_input(spark, stored_rows):
    events = [
        event for n in range(50) for event in make_path_events(f"p{n}", "abcdefgh")
    ]
    actual = frequent_sequences(create_events_df(spark, events)).collect()
    assert {tuple(row.pattern): row.patients for row in actual} == {
        pattern: 50
        for length in (2, 3, 4)
        for pattern in combinations("abcdefgh", length)
    }
    assert max(stored_rows) <= len(events)


def test_sequence_mining_finds_all_patterns_in_long_paths(spark, as_if_large):
    def contains_pattern(path, pattern):
        last_match_hour = -1
        for target in pattern:
            candidate_hours = [
                hour
                for hour, action in path
                if action == target and hour > last_match_hour
            ]
            if not candidate_hours:
                return False
            last_match_hour = min(candidate_hours)
        return True

    rng = random.Random(13)
    paths = [
        [
            (rng.randrange(40), rng.choice("ab"))
            for _ in range(sequences.MAX_SHORT_PATH_EVENTS)
        ]
        + [(rng.randrange(40), rng.choice("cde")) for _ in range(num_rare_events)]
        for num_rare_events in range(10)
    ]
    events = [
        (f"p{n}", a, None, NOON + h * HOUR)
        for n, path in enumerate(paths)
        for h, a in path
    ]
    patterns = [
        pattern for length in (2, 3, 4) for pattern in product("abcde", repeat=length)
    ]
    actual = frequent_sequences(create_events_df(spark, events)).collect()
    assert {tuple(row.pattern): row.patients for row in actual} == Counter(
        pattern
        for path in paths
        for pattern in patterns
        if contains_pattern(path, pattern)
    )


def simulate_known_process(rng):
    """Generate a trace: check-in, two tests in either order, then a drug or a dressing/review loop."""
    tests = rng.sample(["blood", "scan"], 2)
    treatment = rng.choice([["drug"], ["dress", "review"] * rng.randint(1, 3)])
    return [rng.choice(["arrive", " ARRIVE"]), *tests, "decide", *treatment, "leave"]


def test_mine_process_discovers_choices_loops_and_parallel_branches(spark, warehouse):
    rng = random.Random(12)
    events = [
        event
        for n in range(200)
        for event in make_path_events(f"p{n}", simulate_known_process(rng))
    ]
    events += make_path_events("p0", simulate_known_process(rng), NOON + 5 * DAY) * 2
    events += make_path_events(
        "no scan", ["arrive", "blood", "decide", "drug", "leave"]
    )
    events += make_path_events("backwards", ["leave", "decide", "arrive"])
    events += [
        (None, "drug", None, NOON),
        ("p1", None, None, NOON),
        ("p1", "drug", None, None),
    ]
    scores_df = process_model.mine_process(warehouse, create_events_df(spark, events))

    model_df = warehouse.mart(process_model.MODEL_TABLE).read()
    assert {
        (arc.source, arc.target): (arc.relation, arc.gateway)
        for arc in model_df.collect()
    } == {
        ("START", "arrive"): ("sequence", None),
        ("arrive", "blood"): ("sequence", "and"),
        ("arrive", "scan"): ("sequence", "and"),
        ("blood", "scan"): ("parallel", None),
        ("scan", "blood"): ("parallel", None),
        ("blood", "decide"): ("sequence", None),
        ("scan", "decide"): ("sequence", None),
        ("decide", "drug"): ("sequence", "xor"),
        ("decide", "dress"): ("sequence", "xor"),
        ("dress", "review"): ("loop", None),
        ("review", "dress"): ("loop", "xor"),
        ("review", "leave"): ("sequence", "xor"),
        ("drug", "leave"): ("sequence", None),
        ("leave", "END"): ("sequence", None),
    }
    scores_by_patient = {row.patient_id: row for row in scores_df.collect()}
    assert all(scores_by_patient[f"p{n}"].fitness == 1 for n in range(200))
    assert scores_by_patient["p0"].visits == 2
    assert scores_by_patient["no scan"][1:] == (1, 6, 0, 1, pytest.approx(6 / 7))
    assert scores_by_patient["backwards"][1:] == (1, 4, 4, 0, 0)


def test_mine_process_handles_rare_pathways_long_loops_and_simultaneous_actions(
    spark, warehouse
):
    events = [
        event
        for n in range(700)
        for event in make_path_events(f"p{n}", [f"go {n}", f"stop {n}"])
    ]
    for n in range(30):
        events += make_path_events(f"loop {n}", ["in", *"abc" * (1 + n % 3), "out"])
        events += make_path_events(f"loop {n}", ["in", *"abc", "out"], NOON + 9 * DAY)
        steps = [("admit", 0), ("pulse", 1), ("temperature", 1), ("rest", 2)]
        events += [
            (f"tie {n}", action, None, NOON + hour * HOUR) for action, hour in steps
        ]
    scores_df = process_model.mine_process(warehouse, create_events_df(spark, events))
    assert Counter(row.fitness for row in scores_df.collect()) == {1: 760}

    arcs = warehouse.mart(process_model.MODEL_TABLE).read().collect()
    assert {
        (arc.source, arc.target): arc.relation
        for arc in arcs
        if arc.relation != "sequence"
    } == {
        ("c", "a"): "loop",
        ("pulse", "temperature"): "parallel",
        ("temperature", "pulse"): "parallel",
    }


def test_mine_pathways_builds_one_model_per_pathway(spark, warehouse):
    def create_pathway_df(pathway_id, paths):
        rows = [
            (f"p:{n}", action, None, NOON + 7 * step * DAY)
            for n, path in enumerate(paths)
            for step, action in enumerate(path)
        ]
        return create_events_df(spark, rows).withColumn("pathway_id", lit(pathway_id))

    forward = ["1:scan", " Drug"]
    backward = ["drug", "1:scan"]
    events_df = create_pathway_df(1, [backward] + [forward] * 40).union(
        create_pathway_df(-2, [backward] * 5)
    )
    scores = process_model.mine_pathways(warehouse, events_df).collect()
    assert len(scores) == 46
    assert [(row.pathway_id, row.patient_id) for row in scores if row.fitness < 1] == [
        (1, "p:0")
    ]
    arcs = warehouse.mart(process_model.PATHWAY_MODELS_TABLE).read().collect()
    assert {row[:3] for row in arcs} == {
        (pathway_id, *arc)
        for pathway_id, path in ((1, backward[::-1]), (-2, backward))
        for arc in pairwise(["START", *path, "END"])
    }


def test_patient_moves_are_aggregated_across_visits_before_materialization(
    spark, stored_rows
):
    events = [
        event
        for n in range(40)
        for event in make_path_events("p", "abab", NOON + 2 * n * DAY)
    ]
    assert rows_of(
        process_model.build_patient_moves(create_events_df(spark, events))
    ) == [
        ("p", "START", "a", 40, 0, 0, 0),
        ("p", "a", "b", 80, 0, 40, 40),
        ("p", "b", "END", 40, 0, 0, 0),
        ("p", "b", "a", 40, 0, 40, 40),
    ]
    assert stored_rows == [4]


def test_patient_moves_are_unchanged_by_skew_handling(spark, request):
    rng = random.Random(14)
    times = [NOON + rng.randrange(900) * HOUR for _ in range(70)]
    patients = ["shared"] * 400 + [f"p{n % 20}" for n in range(300)]
    events_df = create_events_df(
        spark, [(p, rng.choice("aAbcd"), None, rng.choice(times)) for p in patients]
    )
    expected = rows_of(process_model.build_patient_moves(events_df))
    request.getfixturevalue("as_if_large")
    assert rows_of(process_model.build_patient_moves(events_df)) == expected


def test_conformance_is_unchanged_by_hot_key_slicing(spark, odd_dir, request):
    expected = rows_of(queries.discover_process_model(spark, odd_dir))
    request.getfixturevalue("as_if_large")
    assert rows_of(queries.discover_process_model(spark, odd_dir)) == expected
    assert all(0 <= fitness <= 1 for *_, fitness in expected)


def test_visit_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    events = [event for n in range(500) for event in make_path_events(f"p{n}", "abca")]
    visits_df = timelines.visits(create_events_df(spark, events)).withColumn(
        "task", spark_partition_id()
    )
    events_per_partition = [
        count for _, count in visits_df.groupBy("task").sum("events").collect()
    ]
    assert sum(events_per_partition) == len(events) and max(events_per_partition) <= 200


def test_hot_key_events_are_aggregated_by_day_before_visit_numbering(
    spark, as_if_large, monkeypatch
):
    hot_key_row_counts = []
    original_number_visits = timelines.number_visits

    def number_visits_spy(partial_visits_df, gap):
        hot_key_row_counts.append(
            partial_visits_df.filter("patient_id = 'shared'").count()
        )
        return original_number_visits(partial_visits_df, gap)

    monkeypatch.setattr(timelines, "number_visits", number_visits_spy)
    actions = [None, "a0", *(f"a{n}" for n in range(100))]
    rows = [
        ("shared", action, None, NOON + day * DAY)
        for day in (0, 1, 3)
        for action in actions
    ]
    events_df = create_events_df(spark, [*rows, ("p", None, None, NOON)])
    assert rows_of(timelines.visits(events_df)) == [
        ("p", 1, NOON, NOON, 1, 0),
        ("shared", 1, NOON, NOON + DAY, 204, 100),
        ("shared", 2, NOON + 3 * DAY, NOON + 3 * DAY, 102, 100),
    ]
    assert max(hot_key_row_counts) == 3
    assert [
        action for *_, action in rows_of(timelines.visits_with_first_action(events_df))
    ] == [None, "a0", "a0"]
