"""Group patients by their full sequence of actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    flatten,
    least,
    sha2,
    sort_array,
    struct,
    substring,
    when,
)

from wardflow.operators.ordered import previous, sum_before
from wardflow.operators.timelines import build_timeline_steps

MAX_LISTED_STEPS = 100

_DIGEST_WORDS = 4
_HEX_DIGITS_PER_WORD = 15


def path_variants(
    events: DataFrame, max_listed_steps: int = MAX_LISTED_STEPS
) -> DataFrame:
    """Return one row per distinct path. `path` is null if it exceeds `max_listed_steps` actions.

    A path can be too long for one task, so only its prefix is collected. The suffix is determined
    by the path length and the positions where the action changes. These changes are hashed and
    XORed, in any order and on any task, into a 240-bit digest, so long paths are still
    distinguished by their full sequence.
    """
    position = col("position")
    action = col("label")
    scans = {"position": sum_before("copies"), "previous": previous("label")}
    action_run = array_repeat(
        action, least("copies", max_listed_steps - position).cast("int")
    )
    is_suffix_change = (position >= max_listed_steps) & (action != col("previous"))
    segments = build_timeline_steps(events, "event_name", scans).select(
        "patient_id",
        "copies",
        when(
            position < max_listed_steps, struct(position, action_run.alias("run"))
        ).alias("listed"),
        when(is_suffix_change, sha2(concat_ws(":", position, action), 256)).alias(
            "change"
        ),
    )
    digest_words = [
        substring("change", 1 + index * _HEX_DIGITS_PER_WORD, _HEX_DIGITS_PER_WORD)
        for index in range(_DIGEST_WORDS)
    ]
    paths = segments.groupBy("patient_id").agg(
        F.sum("copies").alias("path_length"),
        flatten(sort_array(collect_list("listed"))["run"]).alias("start"),
        array(
            *(bit_xor(conv(word, 16, 10).cast("long")) for word in digest_words)
        ).alias("rest"),
    )
    variants = paths.groupBy("path_length", "start", "rest").agg(
        F.min("patient_id").alias("first_patient"), count("*").alias("patients")
    )
    path = when(col("path_length") <= max_listed_steps, col("start")).alias("path")
    return variants.select("first_patient", "path_length", "patients", path)
