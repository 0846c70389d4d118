"""Bounded sampling for model training. Hash-based selection keeps it deterministic across runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from wardflow.sources.scratch import materialize, materialize_and_count, release


def uniform_hash(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def sample_rows(
    df: DataFrame, sample_key: Column, limit: int, total_rows: int
) -> DataFrame:
    """Return the `limit` rows with the smallest `sample_key`, which must be a `uniform_hash`.

    `total_rows` is the approximate input row count. An oversampling pre-filter bounds the input to
    the final sort regardless of the number of partitions.
    """
    return (
        df.filter(sample_key * total_rows <= 2 * limit + 100)
        .orderBy(sample_key)
        .limit(limit)
    )


def sample_stratified_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample and materialize at most `max_examples` labelled texts, with an equal quota per label.

    `texts` has the columns `id` and `text`, and `labels` has `id` and `label`. The result has
    `label`, `text` and `rank`, a zero-based index in random order within each label. Rows with
    nulls are dropped, and each id yields at most one example per label. Sampling uses only the
    ids, so only the selected texts are shuffled.
    """
    labels = labels.filter(col("id").isNotNull() & col("label").isNotNull())
    labels_by_frequency = (
        labels.groupBy("label").count().orderBy(desc("count"), "label")
    )
    label_counts, num_classes = materialize_and_count(
        labels_by_frequency.limit(max_examples)
    )
    sampled_ids = (
        labels.join(broadcast(label_counts), "label")
        .select("id", "label", (uniform_hash("id") * col("count")).alias("turn"))
        .filter(col("turn") * num_classes <= max_examples)
        .distinct()
        .orderBy("turn", "id", "label")
        .limit(max_examples)
        .withColumn(
            "rank", row_number().over(Window.partitionBy("label").orderBy("turn")) - 1
        )
    )
    examples = materialize(
        texts.filter(col("text").isNotNull())
        .join(broadcast(sampled_ids), "id")
        .groupBy("label", "rank")
        .agg(F.max("text").alias("text"))
    )
    release(label_counts)
    return examples
