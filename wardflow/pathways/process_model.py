"""Treatment process discovery from the event log, and per-patient conformance checking.

Discovery follows the heuristics miner (Weijters, van der Aalst and Alves de Medeiros, 2006), with
a visit as the case. It needs only directly-follows counts and tolerates noise, such as missing
events or the interleaved visits of walk-ins who share an id.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from wardflow.functions.clock import (
    to_epoch_micros,
    from_epoch_micros,
    duration_to_micros,
    period_start_micros,
)
from wardflow.functions.labels import normalize_label
from wardflow.operators.ordered import (
    Scan,
    next_value,
    previous,
    scan_in_order,
    scan_unskewed,
)
from wardflow.operators.skew import skew_join, split_hot_keys
from wardflow.operators.staging import filter_not_null
from wardflow.operators.timelines import VISIT_GAP, number_visits_by_period
from wardflow.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_result,
)
from wardflow.sources.warehouse import Warehouse

MODEL_TABLE = "mart_process_model"
PATHWAY_MODELS_TABLE = "mart_pathway_models"

# A planned treatment spans many visits, so only a gap longer than this starts a new case.
TREATMENT_GAP = timedelta(days=180)

# Activity labels are lowercase, so these sentinels can't collide with them.
START = "START"
END = "END"

# Break timestamp ties by hash (`lot`). Sorting by name would make them look like a sequence.
_STEP_ORDER = ("micros", "lot", "label")


@dataclass(frozen=True)
class DiscoveryThresholds:
    """Thresholds for filtering and classifying arcs during process discovery.

    An arc is kept if it has at least `local_share` of the moves at its less frequent endpoint,
    regardless of its frequency in the whole log. Two activities are parallel if `tie_share` of the
    moves between them have zero duration. Otherwise, two opposite arcs form a length-two loop if
    `bounce_share` of the rarer arc's moves are immediately reversed. If not, they are parallel
    unless their `dependency` measure shows a dominant direction. An arc closes a longer loop if
    `return_share` of its moves lead to an activity seen earlier in the visit.
    """

    local_share: float = 0.05
    tie_share: float = 0.5
    bounce_share: float = 0.1
    dependency: float = 0.6
    return_share: float = 0.9


def build_patient_moves(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Materialize within-visit directly-follows counts (`moves`) per patient and activity pair.

    Of those moves, `ties` have zero duration, `bounces` are immediately reversed (A -> B -> A), and
    `returns` lead to an activity seen earlier in the visit. Activity labels are normalized, and
    duplicate events count as a single step.
    """
    return materialize_result(_count_moves, events, gap)


def discover_model(
    moves: DataFrame, thresholds: DiscoveryThresholds = DiscoveryThresholds()
) -> DataFrame:
    """Discover the process model, with one row per allowed move from `source` to `target`.

    `relation` is `sequence`, `loop` or `parallel` (either order is allowed). If an activity has
    several outgoing arcs, `gateway` is `and` for a branch that runs in parallel with those in
    `alongside`, and `xor` for an exclusive choice.
    """
    arcs = materialize(
        _classify_relations(_filter_frequent_arcs(moves, thresholds), thresholds)
    )
    is_parallel = col("relation") == "parallel"
    branches = arcs.filter(~is_parallel).select("source", "target")
    parallel_pairs = arcs.filter(is_parallel).select(
        "target", col("source").alias("partner")
    )
    parallel_branches = (
        skew_join(branches, parallel_pairs, ["target"])
        .join(branches.toDF("source", "partner"), ["source", "partner"], "left_semi")
        .groupBy("source", "target")
        .agg(sort_array(collect_list("partner")).alias("alongside"))
    )
    arcs_with_fanout = skew_join(
        arcs, branches.groupBy("source").count(), ["source"], "left"
    )
    is_choice = ~is_parallel & (col("count") > 1)
    return arcs_with_fanout.join(
        parallel_branches, ["source", "target"], "left"
    ).select(
        *arcs.columns,
        when(col("alongside").isNotNull(), "and")
        .when(is_choice, "xor")
        .alias("gateway"),
        coalesce("alongside", array()).alias("alongside"),
    )


def compute_conformance(moves: DataFrame, model: DataFrame) -> DataFrame:
    """Compute how well each patient's path conforms to the model.

    `deviations` counts moves that the model doesn't allow, except between simultaneous events,
    which have no order. `skipped_branches` counts parallel branches that were enabled but never
    executed. `fitness` is 1 when both are zero and approaches 0 as they grow.
    """
    move_count = col("moves")
    arcs = model.select("source", "target", "relation", "alongside")
    replayed_df = skew_join(moves, arcs, ["source", "target"], "left")
    observed_df = replayed_df.select(
        "patient_id",
        col("target").alias("activity"),
        move_count,
        when(col("relation").isNull(), move_count - col("ties")).alias("deviations"),
    )
    enabled_activity = explode("alongside").alias("activity")
    expected_df = replayed_df.select(
        "patient_id", enabled_activity, move_count.alias("due")
    )
    activity_totals = (
        observed_df.unionByName(expected_df, allowMissingColumns=True)
        .fillna(0)
        .groupBy("patient_id", "activity")
        .agg(*(F.sum(name).alias(name) for name in ("moves", "deviations", "due")))
    )
    skipped = col("skipped_branches")
    return (
        activity_totals.groupBy("patient_id")
        .agg(
            F.sum(when(col("activity") == END, move_count)).alias("visits"),
            F.sum(move_count).alias("moves"),
            F.sum("deviations").alias("deviations"),
            F.sum(greatest(col("due") - move_count, lit(0))).alias("skipped_branches"),
        )
        .withColumn(
            "fitness", 1 - (col("deviations") + skipped) / (move_count + skipped)
        )
    )


def mine_process(
    warehouse: Warehouse,
    events: DataFrame,
    thresholds: DiscoveryThresholds = DiscoveryThresholds(),
) -> DataFrame:
    """Discover and publish the model, and return every patient's conformance to it."""
    moves = build_patient_moves(events)
    model_mart = warehouse.mart(MODEL_TABLE)
    model_mart.publish(discover_model(moves, thresholds))
    return compute_conformance(moves, model_mart.read())


def mine_pathways(
    warehouse: Warehouse,
    events: DataFrame,
    thresholds: DiscoveryThresholds = DiscoveryThresholds(),
) -> DataFrame:
    """Publish a model per `pathway_id`, and return each patient's conformance to their pathway.

    Pathways share actions but not protocols. Prefixing patient ids and activities with the pathway
    id keeps the models disjoint, so they can all be mined in a single run.
    """

    def add_pathway_prefix(value: Column) -> Column:
        return concat(col("pathway_id").cast("string"), lit(":"), value)

    def split_pathway_prefix(df: DataFrame, *columns: str) -> DataFrame:
        pathway_ids = (
            substring_index(name, ":", 1).try_cast("long") for name in columns
        )
        unprefixed = {name: regexp_replace(name, r"\A-?\d+:", "") for name in columns}
        return df.select(coalesce(*pathway_ids).alias("pathway_id"), "*").withColumns(
            unprefixed
        )

    key_exprs = {
        "patient_id": col("patient_id"),
        "event_name": normalize_label("event_name"),
    }
    prefixed_events = events.withColumns(
        {name: add_pathway_prefix(value) for name, value in key_exprs.items()}
    )
    moves = build_patient_moves(prefixed_events, TREATMENT_GAP)
    models = materialize(discover_model(moves, thresholds))
    parallel_activities = transform("alongside", lambda name: split(name, ":", 2)[1])
    pathway_models = split_pathway_prefix(models, "source", "target").withColumn(
        "alongside", parallel_activities
    )
    warehouse.mart(PATHWAY_MODELS_TABLE).publish(pathway_models)
    return split_pathway_prefix(compute_conformance(moves, models), "patient_id")


def _count_moves(events: DataFrame, gap: timedelta) -> DataFrame:
    """Count moves per patient. Non-hot keys shuffle once; only hot keys aggregate across tasks."""
    valid_df = filter_not_null(events, "patient_id", "event_datetime", "event_name")
    total = events.count()
    unskewed_df, hot_df = split_hot_keys(valid_df, ["patient_id"], total)
    moves = _sum_over_visits(_single_moves(unskewed_df, gap))
    if hot_df is None:
        return moves
    hot_segments = number_visits_by_period(
        _count_moves_by_period(hot_df, gap, total), gap
    )
    return moves.unionByName(_sum_over_visits(hot_segments))


def _single_moves(events: DataFrame, gap: timedelta) -> DataFrame:
    """Return one row per move, with its `visit_no` and its timestamp as `start`."""
    steps = scan_unskewed(
        _select_steps(events), ["patient_id"], _STEP_ORDER, _neighbour_scans()
    )
    gap_count = count_if(col("micros") - col("micros_before") > duration_to_micros(gap))
    window = Window.partitionBy("patient_id").orderBy(*_STEP_ORDER)
    return _steps_to_moves(
        steps.withColumn("visit_no", gap_count.over(window) + 1), gap
    )


def _count_moves_by_period(events: DataFrame, gap: timedelta, total: int) -> DataFrame:
    """Count moves per period (too short to span two visits), with their `start` and `end`."""
    input_steps = _select_steps(events)
    steps = scan_in_order(
        input_steps, ["patient_id"], _STEP_ORDER, _neighbour_scans(), "copies", total
    )
    return (
        _steps_to_moves(steps, gap)
        .groupBy(
            "patient_id",
            period_start_micros("start", gap).alias("period"),
            "source",
            "target",
        )
        .agg(
            *(F.sum(name).alias(name) for name in ("moves", "ties", "bounces")),
            F.min("start").alias("start"),
            F.max("start").alias("end"),
        )
    )


def _select_steps(events: DataFrame) -> DataFrame:
    return events.select(
        "patient_id",
        to_epoch_micros("event_datetime").alias("micros"),
        normalize_label("event_name").alias("label"),
        lit(1).cast("long").alias("copies"),
    ).withColumn("lot", F.hash("patient_id", "micros", "label"))


def _neighbour_scans() -> dict[str, Scan]:
    return {
        "before": previous("label"),
        "micros_before": previous("micros"),
        "after": next_value("label"),
        "micros_after": next_value("micros"),
    }


def _steps_to_moves(steps: DataFrame, gap: timedelta) -> DataFrame:
    """Emit an incoming move for each non-duplicate step, and a move to `END` for each visit."""
    micros = col("micros")
    activity = col("label")
    gap_micros = duration_to_micros(gap)
    prev_activity = when(
        micros - col("micros_before") <= gap_micros, col("before")
    ).otherwise(START)
    next_activity = when(
        col("micros_after") - micros <= gap_micros, col("after")
    ).otherwise(END)
    is_tie = col("micros_before").eqNullSafe(micros)
    is_short_loop = (
        (prev_activity == next_activity)
        & (prev_activity != activity)
        & (col("copies") == 1)
    )
    moves = array(
        when(
            ~(is_tie & (prev_activity == activity)),
            _move_struct(prev_activity, activity, is_tie, is_short_loop),
        ),
        when(
            next_activity == END,
            _move_struct(activity, next_activity, lit(False), lit(False)),
        ),
    )
    segment_columns = {"moves": lit(1).cast("long"), "start": from_epoch_micros(micros)}
    return (
        steps.select("*", inline(moves))
        .filter(col("source").isNotNull())
        .withColumns(segment_columns)
    )


def _sum_over_visits(segments: DataFrame) -> DataFrame:
    """Sum move counts per patient and activity pair.

    Within a visit, every move to an activity after the first counts toward `returns`.
    """
    target_window = Window.partitionBy("patient_id", "visit_no", "target")
    is_first_occurrence = col("start") == F.min("start").over(target_window)
    return (
        segments.withColumn("returns", col("moves") - is_first_occurrence.cast("long"))
        .groupBy("patient_id", "source", "target")
        .agg(*_move_aggregates())
    )


def _filter_frequent_arcs(
    moves: DataFrame, thresholds: DiscoveryThresholds
) -> DataFrame:
    arc_totals, arc_count = materialize_and_count(
        moves.groupBy("source", "target").agg(*_move_aggregates())
    )
    arcs = arc_totals
    for endpoint in ("source", "target"):
        endpoint_totals = arc_totals.groupBy(endpoint).agg(
            F.sum("moves").alias(f"at_{endpoint}")
        )
        arcs = skew_join(arcs, endpoint_totals, [endpoint], total=arc_count)
    return arcs.filter(
        col("moves") >= least("at_source", "at_target") * thresholds.local_share
    )


def _classify_relations(arcs: DataFrame, thresholds: DiscoveryThresholds) -> DataFrame:
    move_count = col("moves")
    reverse_count = col("reverse_moves")
    pair_window = Window.partitionBy(
        least("source", "target"), greatest("source", "target")
    )
    is_short_loop = (
        col("bounces") >= least(move_count, reverse_count) * thresholds.bounce_share
    )
    relation = (
        when(col("source") == col("target"), "loop")
        .when(
            col("ties") >= (move_count + reverse_count) * thresholds.tie_share,
            "parallel",
        )
        .when((reverse_count > 0) & is_short_loop, "loop")
        .when(
            (reverse_count > 0) & (F.abs("dependency") < thresholds.dependency),
            "parallel",
        )
        .when(col("returns") >= move_count * thresholds.return_share, "loop")
        .when(col("dependency") > 0, "sequence")
    )
    return (
        arcs.withColumn(
            "reverse_moves", F.sum(move_count).over(pair_window) - move_count
        )
        .withColumns(
            {name: F.sum(name).over(pair_window) for name in ("ties", "bounces")}
        )
        .withColumn(
            "dependency",
            (move_count - reverse_count) / (move_count + reverse_count + 1),
        )
        .select("source", "target", relation.alias("relation"), "moves", "dependency")
        .filter(col("relation").isNotNull())
    )


def _move_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("moves", "ties", "bounces", "returns")]


def _move_struct(
    source: Column, target: Column, is_tie: Column, is_short_loop: Column
) -> Column:
    counts = (
        is_tie.cast("long").alias("ties"),
        is_short_loop.cast("long").alias("bounces"),
    )
    return struct(source.alias("source"), target.alias("target"), *counts)
