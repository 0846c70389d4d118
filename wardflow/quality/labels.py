"""Detect values that distort event counts: spelling variants and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, spark_partition_id, struct

from wardflow.functions.labels import normalize_label
from wardflow.functions.names import quoted
from wardflow.operators.skew import skew_join
from wardflow.operators.staging import filter_not_null
from wardflow.sources.scratch import materialize

HEAVY_HITTER_MIN_SHARE = 0.01
COUNT_ERROR_SHARE = 0.001

# The error of a frequent-items sketch with m counters is at most this factor times rows / m.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_MERGE_GROUPS = 256


def spelling_variants(events: DataFrame) -> DataFrame:
    """Map each action name to its most frequent variant, ignoring case and whitespace."""
    by_action = filter_not_null(events, "event_name").groupBy(
        col("event_name").alias("action_name")
    )
    counts = by_action.agg(count("*").alias("events"))
    spellings = materialize(counts.withColumn("plain", normalize_label("action_name")))
    most_frequent = F.min(struct(-col("events"), "action_name"))["action_name"]
    canonical = spellings.groupBy("plain").agg(
        most_frequent.alias("canonical_action"),
        F.sum("events").alias("canonical_events"),
    )
    return skew_join(spellings, canonical, ["plain"]).drop("plain")


def find_heavy_hitters(
    df: DataFrame,
    min_share: float = HEAVY_HITTER_MIN_SHARE,
    max_error: float = COUNT_ERROR_SHARE,
) -> DataFrame:
    """Return values that make up at least `min_share` of a string column, with estimated counts.

    Counts are accurate to `max_error` times the total row count. No value at `min_share` is missed,
    and none below `min_share - 2 * max_error` is returned. Only fixed-size sketches are shuffled,
    never the keys.
    """
    string_columns = [quoted(name) for name, dtype in df.dtypes if dtype == "string"]
    num_counters = math.ceil(_SKETCH_ERROR_FACTOR / max_error)
    # Upper bound on the number of values that can reach the threshold, plus one slot for null.
    k = min(math.floor(1 / (min_share - 2 * max_error)) + 1, num_counters)
    # Merge the sketches in two stages so that no task receives one from every other task.
    merge_group = (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merge_group")
    sketches = (
        df.select(*string_columns, merge_group)
        .unpivot("merge_group", string_columns, "column_name", "value")
        .groupBy("column_name", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
            count("*").alias("rows"),
        )
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {k})"
    )
    return (
        sketches.groupBy("column_name")
        .agg(top_k.alias("top"), F.sum("rows").alias("rows"))
        .select("column_name", "rows", inline("top").alias("key_value", "approx_rows"))
        .filter(col("key_value").isNotNull())
        .filter(col("approx_rows") >= col("rows") * (min_share - max_error))
        .drop("rows")
    )
