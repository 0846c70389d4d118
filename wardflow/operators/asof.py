"""As-of join: match each row to the nearest row in time from another table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from wardflow.functions.clock import to_epoch_micros
from wardflow.operators.ordered import last_non_null_before, scan_in_order


def asof_join(
    left: DataFrame,
    right: DataFrame | Column,
    keys: Sequence[str],
    time: str,
    direction: Literal["backward", "forward"] = "backward",
    inclusive: bool = True,
    total: int | None = None,
) -> DataFrame:
    """Return distinct `left` rows with the nearest same-key `right` row as a `match` struct.

    `match` is null for unmatched rows. `inclusive` allows matches on equal timestamps. Ties go to
    the row with the greatest values in its other columns. Keys and timestamps must not be null.

    Both sides are unioned into one timeline and scanned once, avoiding a pairwise join. Pass their
    combined row count, or a close upper bound, as `total` to skip counting them.

    If both sides are in one table, pass it as `left` and a predicate selecting the right-side rows
    as `right`. Both sides then share one scan, and `match` contains only the timestamp.
    """
    sort_key = (
        to_epoch_micros(time) * {"backward": 1, "forward": -1}[direction]
    ).alias("_tick")
    left_order = lit(0)
    right_order = lit(-1 if inclusive else 1)
    if isinstance(right, Column):
        # Only the left side needs its non-key columns in the shuffle.
        non_key_cols = [name for name in left.columns if name not in keys]
        merged = left.select(
            *keys,
            *(
                when(right, None).otherwise(col(name)).alias(name)
                for name in non_key_cols
            ),
            sort_key,
            when(right, right_order).otherwise(left_order).alias("_turn"),
            when(right, struct(time)).alias("_offer"),
        )
    else:
        value_cols = [name for name in right.columns if name not in (*keys, time)]
        tagged_left = left.select("*", sort_key, left_order.alias("_turn"))
        tagged_right = right.select(
            *keys,
            sort_key,
            right_order.alias("_turn"),
            struct(time, *value_cols).alias("_offer"),
        )
        merged = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    timeline = scan_in_order(
        merged.withColumn("_copies", lit(1)),
        keys,
        ["_tick", "_turn", "_offer"],
        {"match": last_non_null_before("_offer")},
        weight="_copies",
        total=total,
    )
    return timeline.filter(col("_turn") == 0).select(*left.columns, "match").distinct()
