"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardflow.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": "sk ja ol vin ter hav nes fjo rd ung".split(),
    "south": "ma ri lo pe za ción ue da mi ño".split(),
    "east": "жи ва ко ст ро не ми да ль ю".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "key",
        "row",
        "node",
        "label",
        "rank",
        "size",
        "score",
        "predicted",
        "lang_pred",
    ),
    *(
        "position",
        "lot",
        "bucket",
        "shard",
        "slot",
        "fingerprint",
        "component_id",
        "doc",
        "host",
    ),
    *("start", "tokens", "vector", "cells", "rule", "_salt", "_range", "with.dot"),
)


def prose(seed: Any, words: int, language: str = "north") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(f"{seed}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def junk(seed: Any, words: int) -> str:
    """Generate low-quality text by uppercasing each word and appending symbols."""
    return " ".join(f"{word.upper()}!!###" for word in prose(seed, words).split())


def make_edge_case_documents(first_id: int = 9_000) -> list[tuple]:
    """Return rows with nulls in every column, blank and long texts, and duplicate rows and ids."""
    duplicate_row = (first_id, prose("repeated", 60), "north", "a")
    return [
        duplicate_row,
        duplicate_row,
        (first_id, prose("same id", 60), "north", "b"),
        (first_id + 1, None, "north", "a"),
        (first_id + 2, "", None, None),
        (first_id + 3, " \t\n\x0b\x0c\r", "south", ""),
        (first_id + 4, "12 + 34 = 46 😀\x00", "south", "b"),
        (first_id + 5, prose("long", 70_000, "south"), None, None),
        (first_id + 6, "Été ÉTÉ", "south", "é"),
        (None, prose("no id", 60), "north", "a"),
        (None, None, None, None),
    ]


def create_test_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with internal operator columns."""
    return create_small_dataframe(spark, rows, schema).withColumns(
        {n: lit("extra") for n in CONFLICTING_COLUMN_NAMES}
    )


def brute_force_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the lowest id in its connected component, using brute force."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_full_row_shuffles(df: DataFrame) -> int:
    """Count the shuffles that carry full input rows, including the text."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    plan = sql_utils.explainString(df._jdf.queryExecution(), "formatted")
    return len(re.findall(r"\) Exchange\nInput .*\b(?:row|first)#", plan))


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether any operator in the physical plan runs in a Python worker."""
    return any(
        marker in get_physical_plan(df) for marker in ("Python", "Pandas", "InArrow")
    )
