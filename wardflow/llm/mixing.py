"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source queues its documents in shuffled order, once per epoch. A copy's virtual finish time is
its source's cumulative queued word count divided by the source's target. Sorting all copies by
finish time interleaves the sources so that every prefix preserves their proportions. The mix is
the prefix that fills the budget. Sources are never collected to the driver, and no single task
holds an entire source or all duplicates of a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wardflow.llm.text import word_count
from wardflow.operators.numbering import add_row_numbers, add_running_totals
from wardflow.operators.skew import hot_keys_from_counts, deduplicate_for_join
from wardflow.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
    materialize_result,
)


@dataclass(frozen=True)
class SourceMixer:
    """Samples `budget_share` of a corpus's words, using each document at most `max_epochs` times.

    `weights` has two columns: source and weight. Null is a valid source. Sources without a
    positive weight are excluded, and duplicate entries use the maximum weight. The budget is
    allocated in proportion to weight. Any allocation that a source can't fill within `max_epochs`
    is redistributed among the remaining sources.
    """

    weights: DataFrame
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self) -> None:
        if self.max_epochs < 1 or self.budget_share < 0:
            raise ValueError("Need at least one epoch and a budget that isn't negative")

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        The output has the id, the source, `size` in words, the source's `source_size` and
        `target`, the `positions` of the row's copies in the mix, and the number of words `taken`.

        Duplicate rows and rows with null ids count as separate documents. Null or blank texts have
        size 0 and are never selected. Texts are never truncated, regardless of length. Ties are
        broken by a seeded hash, so results are deterministic. Other columns are ignored, and empty
        input gives empty output.
        """
        schedule_df = self._schedule(docs)
        selected_position = when(col("chosen"), col("position"))
        return (
            schedule_df.groupBy("row_id", "key", "size", "source_size", "target")
            .agg(sort_array(collect_list(selected_position)).alias("positions"))
            .select(
                col("key.id").alias(self.id_col),
                col("key.source.name").alias(self.source_col),
                *("size", "source_size", "target", "positions"),
                (col("size") * F.size("positions")).alias("taken"),
            )
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the unmodified rows selected by `plan`, once per copy and ordered by position."""
        selected_df = materialize_result(self._chosen, docs)
        hot_keys = hot_keys_from_counts(
            selected_df.groupBy("key").count(), ["key"], selected_df.count()
        )
        keyed_df = docs.select(self._key().alias("key"), struct("*").alias("row"))
        mixed_df = hot_keys.join(
            selected_df, deduplicate_for_join(keyed_df, "key", selected_df)
        )
        return mixed_df.orderBy("position").select("row.*")

    def _chosen(self, docs: DataFrame) -> DataFrame:
        return self._schedule(docs).filter("chosen").select("key", "position")

    def _key(self) -> Column:
        """Build the document key as a struct, which makes equality on its fields null-safe."""
        return struct(
            xxhash64(lit(self.seed), self.id_col, self.text_col).alias("lot"),
            col(self.id_col).alias("id"),
            struct(col(self.source_col).alias("name")).alias("source"),
        )

    def _schedule(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row and epoch, with its queue `position` and `chosen` flag."""
        sizes_df, row_count = materialize_and_count(
            docs.select(
                self._key().alias("key"), word_count(col(self.text_col)).alias("size")
            )
            .withColumn("source", col("key.source"))
            .withColumn("row_id", monotonically_increasing_id())
        )
        sources_df, budget = self._targets(sizes_df)
        hot_sources = hot_keys_from_counts(sources_df, ["source"], row_count)
        joined_df = hot_sources.join(sizes_df, sources_df.drop("count")).drop("source")
        # Equal sort keys land in one partition, so both sorts use `row_id` as a final tiebreaker.
        shuffled_order = ["source_number", "key", "row_id"]
        queued_df = add_running_totals(
            joined_df, shuffled_order, {"reached": col("size")}
        )

        queued_words = (
            col("epoch") * col("source_size") + col("reached") - col("source_start")
        )
        finish_time = when(col("size") > 0, try_divide(queued_words, col("target")))
        epochs = explode(sequence(lit(0), lit(self.max_epochs - 1)))
        schedule_df = add_running_totals(
            queued_df.withColumn("epoch", epochs).withColumn("finish", finish_time),
            [asc_nulls_last("finish"), "key", "epoch", "row_id"],
            {"spent": col("size"), "served": lit(1)},
        )
        # Include the copy that crosses the budget if at least half of it fits.
        in_budget = col("finish").isNotNull() & (
            col("spent") - col("size") / 2 <= budget
        )
        return schedule_df.withColumns(
            {"position": col("served") - 1, "chosen": in_budget}
        )

    def _targets(self, sizes_df: DataFrame) -> tuple[DataFrame, float]:
        """Return each source's row `count`, rank, offset, size and `target`, plus the budget."""
        weights_df = (
            self.weights.toDF("name", "weight")
            .groupBy(struct("name").alias("source"))
            .agg(F.max(nanvl(col("weight").cast("double"), lit(0.0))).alias("weight"))
        )
        size = col("source_size")
        weight = col("weight")
        sources_df, (total_words, total_weight) = materialize_and_measure(
            sizes_df.groupBy("source")
            .agg(F.sum("size").alias("source_size"), count("*").alias("count"))
            .join(weights_df, "source", "left")
            .withColumn("weight", greatest(weight, lit(0.0))),
            struct(zeroifnull(F.sum(size)), zeroifnull(F.sum(weight))),
        )
        budget = self.budget_share * total_words

        # Water-filling: rank sources in the order they are exhausted. For each, compute the words
        # left per unit of weight if all earlier sources are exhausted. The level is the maximum.
        ranked_df = add_running_totals(
            sources_df,
            [try_divide(size, weight).asc_nulls_last(), "source"],
            {"source_number": lit(1), "words_so_far": size, "weight_so_far": weight},
        ).withColumn("source_start", col("words_so_far") - size)
        candidate_levels = try_divide(
            budget - self.max_epochs * col("source_start"),
            total_weight - col("weight_so_far") + weight,
        )
        level = (
            ranked_df.filter(weight > 0).agg(F.max(candidate_levels)).first()[0] or 0.0
        )
        target = least(weight * level, (size * self.max_epochs).cast("double")).alias(
            "target"
        )
        targets_df = ranked_df.select(
            "source", "count", "source_number", "source_start", size, target
        )
        return materialize(targets_df), budget


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign weights from `cycle` round-robin to the sources in code point order, nulls last."""
    sources_df = docs.select(col(source_col).alias("source")).distinct()
    numbered_df = add_row_numbers(sources_df, [asc_nulls_last("source")], "number")
    weight = get(lit(list(cycle)), (col("number") % len(cycle)).cast("int"))
    return numbered_df.select("source", weight.alias("weight"))
