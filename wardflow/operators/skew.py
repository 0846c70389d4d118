"""Hot key detection and skew-aware joins.

A single id, such as the one shared by all walk-ins, can account for a third of the log. A
fixed-size sample identifies the hot keys and their slice boundaries. Sampling only affects
partitioning: every row is still processed, and results don't depend on the sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from wardflow.session import estimated_bytes
from wardflow.sources.scratch import materialize_and_count

# Minimum number of rows per slice when splitting a hot key.
MIN_SLICE_ROWS_CONF_KEY = "spark.wardflow.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 5_000

# Maximum number of slices across all hot keys, which bounds the sample and broadcast sizes.
MAX_SLICES = 20_000
SAMPLE_ROWS_PER_SLICE = 40
SLICES_PER_TASK = 4

# Target row count for tasks that hold their rows in memory, regardless of table size.
ROWS_PER_TASK = 250_000

# Maximum number of 64-bit hashes to broadcast directly (tens of megabytes).
MAX_BROADCAST_HASHES = 2_000_000

# Larger sets use a Bloom filter of 64-bit words; four words take the space of one broadcast hash.
# The false positive rate is about 0.5% at the default keys per word and about 50% at the maximum.
BLOOM_WORDS_PER_HASH = 4
BLOOM_KEYS_PER_WORD = 4
MAX_BLOOM_KEYS_PER_WORD = 32
BLOOM_BLOCK_WORDS = 32


@dataclass(frozen=True)
class HotKeys:
    """The values of `keys` that have too many rows for a single task.

    `table` has one row per hot key (so fewer than `MAX_SLICES`) with its slice count in `_slices`
    and slice boundaries in `_cuts`. It is None if there are no hot keys. `has_ties` indicates
    duplicate boundaries, which occur when more rows share a sort value than fit in one slice.
    """

    keys: tuple[str, ...]
    table: DataFrame | None = None
    most_slices: int = 1
    has_ties: bool = False

    def attach(self, rows: DataFrame, column: str) -> DataFrame:
        """Add the `_slices` or `_cuts` column to `rows`. It is null for non-hot keys."""
        hot_keys_df = broadcast(self.table.select("_hot_key", column))
        return rows.join(
            hot_keys_df, struct(*self.keys) == col("_hot_key"), "left"
        ).drop("_hot_key")

    @property
    def salted_keys(self) -> list[str]:
        """The join keys, including `_salt` if there are hot keys."""
        return [*self.keys] if self.table is None else [*self.keys, "_salt"]

    def spread(self, facts: DataFrame) -> DataFrame:
        """Add a salt that distributes each hot key's rows across its slices."""
        if self.table is None:
            return facts
        # The partition id separates duplicate rows and, unlike rand(), is stable across retries.
        salt = pmod(F.hash(spark_partition_id(), *facts.columns), _slices())
        return self.attach(facts, "_slices").select(*facts.columns, salt.alias("_salt"))

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup rows once per salt value."""
        if self.table is None:
            return lookup
        salts = explode(sequence(lit(0), _slices() - 1))
        return self.attach(lookup, "_slices").select(
            *lookup.columns, salts.alias("_salt")
        )

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `facts` to `lookup`, salting hot keys to distribute them across tasks."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A {how} join would keep the copies of unmatched lookup rows"
            )
        return (
            self.spread(facts)
            .join(self.copy(lookup), self.salted_keys, how)
            .drop("_salt")
        )


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    total: int | None = None,
    tasks: int = 1,
) -> HotKeys:
    """Sample `rows` to find keys large enough to fill at least two slices.

    Slice boundaries are values of the `order_by` columns. Pass `total` if the row count is known,
    and `tasks` if the rows will be split across more tasks than the session has shuffle partitions.
    """
    spark = rows.sparkSession
    total = rows.count() if total is None else total
    slice_rows = _rows_per_slice(spark, total, tasks)
    if total < 2 * slice_rows:
        return HotKeys(tuple(keys))

    step = min(SAMPLE_ROWS_PER_SLICE, int(slice_rows))
    sort_key = struct(*order_by) if order_by else lit(0)
    boundaries = F.filter(
        sort_array("drawn"), lambda _, index: (index > 0) & (index % step == 0)
    )
    hot_keys_df = (
        rows.select(struct(*keys).alias("_hot_key"), sort_key.alias("position"))
        .sample(fraction=step / slice_rows, seed=0)
        .groupBy("_hot_key")
        .agg(collect_list("position").alias("drawn"))
        .filter(size("drawn") >= 2 * step)
        .select("_hot_key", boundaries.alias("_cuts"))
        .withColumn("_slices", size("_cuts") + 1)
        .withColumn("_tied", size(array_distinct("_cuts")) < size("_cuts"))
    )
    arrow_table = hot_keys_df.toArrow()
    if not arrow_table.num_rows:
        return HotKeys(tuple(keys))
    max_slices = max(arrow_table["_slices"].to_pylist())
    has_ties = any(arrow_table["_tied"].to_pylist())
    return HotKeys(
        tuple(keys),
        spark.createDataFrame(arrow_table, hot_keys_df.schema),
        max_slices,
        has_ties,
    )


def hot_keys_from_counts(counts: DataFrame, keys: Sequence[str], total: int) -> HotKeys:
    """Identify hot join keys from each key's `count` and the `total` row count."""
    slices = floor(col("count") / _rows_per_slice(counts.sparkSession, total)).cast(
        "int"
    )
    hot_keys_df = counts.select(
        struct(*keys).alias("_hot_key"), slices.alias("_slices")
    )
    hot_keys_df, hot_key_count = materialize_and_count(
        hot_keys_df.filter(col("_slices") > 1)
    )
    return HotKeys(tuple(keys), hot_keys_df if hot_key_count else None)


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], total: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into non-hot-key rows and hot-key rows (None if there are no hot keys).

    Non-hot-key rows are repartitioned by key, with a partition count that scales with `total`.
    Per-key windows and aggregations then need no further shuffle, and memory per task doesn't grow
    with the table.
    """
    tasks = target_partition_count(rows.sparkSession, total)
    hot_keys = find_hot_keys(rows, keys, total=total, tasks=tasks)
    if hot_keys.table is None:
        return rows.repartition(tasks, *keys), None
    tagged_df = hot_keys.attach(rows, "_slices")
    is_hot = col("_slices").isNotNull()
    unskewed_df, hot_df = (
        tagged_df.filter(condition).drop("_slices") for condition in (~is_hot, is_hot)
    )
    return unskewed_df.repartition(tasks, *keys), hot_df


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    total: int | None = None,
) -> DataFrame:
    """Join potentially skewed `facts` to a `lookup` with few rows per key.

    Spark broadcasts a lookup within the session's broadcast threshold, so skew has no effect.
    Otherwise, hot keys are salted. Detecting them rescans `facts`, so pass a materialized or cached
    DataFrame, and its row count as `total` if known.
    """
    if _fits_broadcast(lookup):
        return facts.join(lookup, list(keys), how)
    return find_hot_keys(facts, keys, total=total).join(facts, lookup, how)


def deduplicate_and_join(
    rows: DataFrame, stored_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Deduplicate `rows` by `key` and join to `stored_df`, reusing the same shuffle."""
    return deduplicate_for_join(rows, key, stored_df).join(stored_df, key, how)


def deduplicate_for_join(rows: DataFrame, key: str, stored_df: DataFrame) -> DataFrame:
    """Deduplicate `rows` by `key` so that a join with `stored_df` can reuse the partitioning."""
    # A stored struct has nullable fields. If the join had to cast the key, it would shuffle again.
    cast_df = rows.withColumn(key, col(key).cast(stored_df.schema[key].dataType))
    return cast_df.dropDuplicates([key])


def prefilter(
    rows: DataFrame, probe: DataFrame, keys: Sequence[str], probe_count: int
) -> DataFrame:
    """Drop rows that can't match `probe` on `keys` before they are shuffled for a join.

    Broadcasts the key hashes, or a Bloom filter if there are many, so some false positives remain.
    Returns `rows` unfiltered if `probe` is large enough to saturate the Bloom filter.
    """
    return split_by_prefilter(rows, probe, keys, probe_count)[0]


def split_by_prefilter(
    rows: DataFrame, probe: DataFrame, keys: Sequence[str], probe_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that `prefilter` keeps and those it drops."""
    max_words = MAX_BROADCAST_HASHES * BLOOM_WORDS_PER_HASH
    if probe_count > max_words * MAX_BLOOM_KEYS_PER_WORD:
        return rows, rows.limit(0)
    if probe_count > MAX_BROADCAST_HASHES:
        return _bloom_split(
            rows, probe, keys, min(probe_count // BLOOM_KEYS_PER_WORD, max_words)
        )
    hashes = broadcast(probe.select(xxhash64(*keys).alias("_wanted")))
    hash_matches = xxhash64(*keys) == col("_wanted")
    return rows.join(hashes, hash_matches, "left_semi"), rows.join(
        hashes, hash_matches, "left_anti"
    )


def min_slice_rows(spark: SparkSession) -> int:
    """Return the configured minimum row count that justifies a separate task."""
    return int(spark.conf.get(MIN_SLICE_ROWS_CONF_KEY, str(DEFAULT_MIN_SLICE_ROWS)))


def partition_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Return a partition count for `rows`, for use where Spark won't coalesce small partitions."""
    return min(rows // min_slice_rows(spark) + 1, _max_tasks(spark))


def target_partition_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count that keeps cores busy and caps tasks near `ROWS_PER_TASK` rows."""
    min_partitions = min(
        partition_count_for_rows(spark, rows), spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, -(-rows // ROWS_PER_TASK))


def _bloom_split(
    rows: DataFrame, probe: DataFrame, keys: Sequence[str], word_count: int
) -> tuple[DataFrame, DataFrame]:
    """Implement `split_by_prefilter` with a Bloom filter of about `word_count` words.

    Each key sets four bits in a single word.
    """
    key_hash = xxhash64(*keys).alias("_hash")
    one = lit(1).cast("long")

    def hash_bucket(shift: int, bucket_count: int) -> Column:
        return (shiftrightunsigned("_hash", shift) % bucket_count).cast("int")

    bits = (
        call_function("shiftleft", one, hash_bucket(shift, 64))
        for shift in (0, 6, 12, 18)
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    slot = hash_bucket(24, BLOOM_BLOCK_WORDS)
    block = hash_bucket(32, word_count // BLOOM_BLOCK_WORDS + 1)
    slot_masks = (
        when(col("_slot") == n, col("_mask")) for n in range(BLOOM_BLOCK_WORDS)
    )
    # Each task touches nearly every block, so hashes are cheaper to shuffle than partial blocks.
    blocks = (
        probe.select(key_hash)
        .withColumn("_block", block)
        .repartition("_block")
        .withColumns({"_slot": slot, "_mask": mask})
        .groupBy("_block")
        .agg(array(*(bit_or(word.otherwise(0)) for word in slot_masks)).alias("_words"))
    )
    joined_df = rows.select("*", key_hash).join(
        broadcast(blocks), block == col("_block"), "left"
    )
    might_match = get("_words", slot).bitwiseAND(mask).eqNullSafe(mask)
    temp_columns = ("_hash", "_block", "_words")
    return joined_df.filter(might_match).drop(*temp_columns), joined_df.filter(
        ~might_match
    ).drop(*temp_columns)


def _rows_per_slice(spark: SparkSession, total: int, tasks: int = 1) -> float:
    max_slices = min(SLICES_PER_TASK * max(_max_tasks(spark), tasks), MAX_SLICES)
    return max(total / max_slices, min_slice_rows(spark))


def _max_tasks(spark: SparkSession) -> int:
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def _slices() -> Column:
    return coalesce("_slices", lit(1))


def _fits_broadcast(rows: DataFrame) -> bool:
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
