"""Mine frequent sequential patterns of two to four actions.

Each patient's frequent actions are stored as one path. Only frequent prefixes are extended, one
action at a time, and patterns are counted in the task that reads the path. This shuffles only
events and counts, never a patient's patterns, which can be thousands of times more numerous.

A path contains (a, b, c, d) if and only if the first b after its first a precedes the last c before
its last d. Long paths are pruned by aggregation to the events that can fill one of those positions.
Pruning preserves every pattern, and the pruned length depends only on the frequent action count.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    inline,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wardflow.functions.clock import to_epoch_micros
from wardflow.operators.skew import prefilter, target_partition_count, skew_join
from wardflow.operators.staging import filter_not_null
from wardflow.sources.scratch import materialize, materialize_and_count, release

MIN_SUPPORT = Fraction(1, 10)

# Up to this many events, pruning a path costs more than it saves. This does not affect results.
MAX_SHORT_PATH_EVENTS = 500

_PATTERN_POSITIONS = ("a", "b", "c", "d")
_MIN_TIME_SENTINEL = -(2**63)


def frequent_sequences(
    events: DataFrame, min_support: Fraction = MIN_SUPPORT
) -> DataFrame:
    """Return each `pattern` found in strict time order in at least `min_support` of patients."""
    valid_events = filter_not_null(
        events, "patient_id", "event_name", "event_datetime"
    ).select("patient_id", "event_name", to_epoch_micros("event_datetime"))
    valid_events = valid_events.toDF("patient_id", "action", "time")
    action_spans = materialize(
        valid_events.groupBy("patient_id", "action").agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            count("*").alias("events"),
        )
    )
    path_lengths, patient_count = materialize_and_count(
        action_spans.groupBy("patient_id").agg(F.sum("events").alias("events"))
    )
    is_frequent = col("count") >= math.ceil(patient_count * min_support)
    frequent_actions = action_spans.groupBy("action").count().filter(is_frequent)
    action_codes = materialize(
        frequent_actions.select("action", monotonically_increasing_id().alias("code"))
    )
    paths = _store_paths(
        valid_events, action_spans, path_lengths, action_codes, events.count()
    )

    matches = paths.select("path", inline("path")).filter(
        col("previous") == _MIN_TIME_SENTINEL
    )
    matches = matches.select("path", col("code").alias(_PATTERN_POSITIONS[0]), "time")
    pattern_dfs = []
    for length in range(2, len(_PATTERN_POSITIONS) + 1):
        position_columns = _PATTERN_POSITIONS[:length]
        matches = _grow(matches, position_columns[-1])
        counts, num_patterns = materialize_and_count(
            matches.groupBy(*position_columns).count().filter(is_frequent)
        )
        pattern_dfs.append(
            counts.select(array(*position_columns).alias("codes"), "count")
        )
        matches = prefilter(matches, counts, position_columns, num_patterns)
    release(action_spans, path_lengths, paths)
    patterns = _decode_patterns(reduce(DataFrame.union, pattern_dfs), action_codes)
    return patterns.withColumn("support", col("patients") / patient_count)


def _store_paths(
    events: DataFrame,
    action_spans: DataFrame,
    path_lengths: DataFrame,
    action_codes: DataFrame,
    event_count: int,
) -> DataFrame:
    """Materialize each patient's `path`: structs of `code`, `time` and that code's `previous` time."""
    events = skew_join(events, action_codes, ["action"], total=event_count).select(
        "patient_id", "code", "time"
    )
    long_paths = path_lengths.filter(col("events") > MAX_SHORT_PATH_EVENTS)
    boundaries = materialize(
        skew_join(action_spans, action_codes, ["action"])
        .join(long_paths, "patient_id", "left_semi")
        .groupBy("patient_id")
        .agg(collect_set("first").alias("firsts"), collect_set("last").alias("lasts"))
    )
    short_path_events = skew_join(
        events, boundaries, ["patient_id"], "left_anti", event_count
    )
    pruned_events = _select_boundary_events(
        skew_join(events, boundaries, ["patient_id"], total=event_count)
    )

    def with_previous_time(event: Column, index: Column) -> Column:
        previous = get("path", index - 1)
        time = when(previous["code"] == event["code"], previous["time"]).otherwise(
            _MIN_TIME_SENTINEL
        )
        return event.withField("previous", time)

    paths = materialize(
        short_path_events.unionByName(pruned_events)
        .repartition(
            target_partition_count(events.sparkSession, event_count), "patient_id"
        )
        .groupBy("patient_id")
        .agg(sort_array(collect_list(struct("code", "time"))).alias("path"))
        .select(transform("path", with_previous_time).alias("path"))
    )
    release(boundaries)
    return paths


def _select_boundary_events(events: DataFrame) -> DataFrame:
    """Keep each code's first and last event per interval between a patient's `firsts` and `lasts`."""
    time = col("time")
    started_count = size(F.filter("firsts", lambda first: first < time))
    unfinished_count = size(F.filter("lasts", lambda last: last > time))
    return (
        events.withColumn("stretch", started_count - unfinished_count)
        .groupBy("patient_id", "code", "stretch")
        .agg(array_distinct(array(F.min(time), F.max(time))).alias("times"))
        .select("patient_id", "code", explode("times").alias("time"))
    )


def _grow(matches: DataFrame, position_column: str) -> DataFrame:
    """Extend each prefix match ending at `time` with the next occurrence of each code."""
    prefix_end = col("reached")
    return (
        matches.withColumnRenamed("time", "reached")
        .select("*", inline("path"))
        .filter((col("previous") <= prefix_end) & (prefix_end < col("time")))
        .withColumnRenamed("code", position_column)
        .drop("previous", "reached")
    )


def _decode_patterns(counts: DataFrame, action_codes: DataFrame) -> DataFrame:
    actions = sort_array(collect_list(struct("place", "action")))["action"]
    return (
        counts.select("*", posexplode("codes").alias("place", "code"))
        .join(action_codes, "code")
        .groupBy("codes", col("count").alias("patients"))
        .agg(actions.alias("pattern"))
        .select("pattern", "patients")
    )
