"""Streaming sinks. Spark retries a micro-batch after a crash, so every sink is idempotent."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.streaming import DataStreamWriter

from wardflow.functions.clock import truncate_to_day
from wardflow.functions.names import quoted
from wardflow.sources.files import Folder
from wardflow.sources.warehouse import Relation, Snapshot, Table, View, Warehouse

BATCHES_PER_COMPACTION = 32

# The console sink requires a row limit. No result that it can hold exceeds this one.
_MAX_CONSOLE_ROWS = 2**31 - 1
_OWNER_MARKER = "_stream.json"


def bind_to_checkpoint(table: Relation) -> None:
    """Bind `table` to the running query's checkpoint, or raise if it is bound to another.

    A new checkpoint restarts batch IDs at 0, which would overwrite existing batches.
    """
    current_query = {
        "query_id": table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    }
    folder = Folder(table.spark, table.location)
    owner = folder.read_json(_OWNER_MARKER)
    if owner is None:
        folder.write_json(_OWNER_MARKER, current_query)
    elif owner != current_query:
        raise RuntimeError(f"{table.name} was filled from another checkpoint")


def complete_output(result: DataFrame, table: Snapshot | None) -> DataStreamWriter:
    """Build a complete-mode writer for `table`, or for the console if `table` is None."""
    writer = result.writeStream.outputMode("complete")
    if table is None:
        return writer.format("console").options(
            truncate=False, numRows=_MAX_CONSOLE_ROWS
        )
    return writer.foreachBatch(
        lambda batch, batch_id: publish_batch(table, batch, batch_id)
    )


def publish_batch(table: Snapshot, batch: DataFrame, batch_id: int) -> None:
    """Publish `batch`, the complete result as of a micro-batch, as the current snapshot."""
    bind_to_checkpoint(table)
    table.publish(batch, batch_id=batch_id)


def append_batch(table: Table, batch: DataFrame, batch_id: int) -> None:
    """Write a micro-batch to its own partition of `table`, overwriting any earlier attempt."""
    bind_to_checkpoint(table)
    table.replace_partition(batch, "batch_id", batch_id)


def read_batches(table: Table) -> DataFrame:
    """Read all rows written by `append_batch`."""
    return table.read().drop("batch_id")


class UpsertSink:
    """A merge-on-read sink that upserts micro-batches into a mart by key.

    Rewriting a large Parquet table for every micro-batch would cause heavy write amplification.
    Instead, each batch writes only its changed rows, and the mart is a view that merges them with
    a base table. The changes are compacted into the base every `compact_every` batches.

    `merge` maps value columns to SQL aggregates. Unmapped columns take the key's latest value.

    If `time` names a timestamp key, compaction moves unchanged days from the base to the
    append-only `settled` table, so its cost doesn't grow with the history. A settled day can still
    be updated: the view merges its new rows with the existing ones.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        merge: Mapping[str, str] | None = None,
        time: str | None = None,
        compact_every: int = BATCHES_PER_COMPACTION,
    ) -> None:
        self.view = warehouse.view(name, warehouse.mart_schema)
        self.base = warehouse.mart(f"{name}_base")
        self.changes = warehouse.table(f"{name}_changes", warehouse.mart_schema)
        self.settled = warehouse.table(f"{name}_settled", warehouse.mart_schema)
        self.keys = keys
        self.merge = merge or {}
        self.time = time
        self.compact_every = compact_every
        self._last_folded = (
            f"(SELECT coalesce(max(batch_id), -1) FROM {self.base.name})"
        )
        self._unfolded = f"{self.changes.name} WHERE batch_id > {self._last_folded}"

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch, which must have at most one row per key."""
        bind_to_checkpoint(self.changes)
        # A slot is reused one full compaction cycle after its rows were merged into the base, when
        # no reader still needs them. This bounds the size of the change table.
        slot = batch_id % (2 * self.compact_every)
        changes = batch.withColumn("batch_id", lit(batch_id).cast("long"))
        self.changes.replace_partition(changes, "slot", slot)
        self.published_view()
        if (batch_id + 1) % self.compact_every == 0:
            self._compact()

    def read(self) -> DataFrame:
        """Return the current state of the mart."""
        return self.published_view().read()

    def published_view(self) -> View:
        """Return the mart's view, publishing it first if it isn't registered in the catalog."""
        if not self.view.is_registered():
            self.base.declare(self._no_rows().schema)
            sources = [self.base.name, self._unfolded]
            if self.time:
                self.settled.replace_partition(self._no_rows(), "settled_by", -1)
                # Expose settled rows only after the base snapshot that excludes them is published.
                sources.append(
                    f"{self.settled.name} WHERE settled_by <= {self._last_folded}"
                )
            self.view.publish(self._merged(sources))
        return self.view

    def _compact(self) -> None:
        spark = self.base.spark
        self.base.declare(self._no_rows().schema)
        sources = [self.base.name, self._unfolded]
        compacted = spark.sql(self._merged(sources, "max(batch_id) AS batch_id"))
        if self.time:
            day = truncate_to_day(self.time)
            changes = spark.sql(f"SELECT * FROM {self._unfolded}")
            latest_batch_id, changed_days = changes.agg(
                F.max("batch_id"), collect_set(day)
            ).first()
            if latest_batch_id is None:
                return
            is_active = day.isNull() | day.isin(changed_days)
            self.settled.replace_partition(
                compacted.filter(~is_active), "settled_by", latest_batch_id
            )
            compacted = compacted.filter(is_active)
        self.base.publish(compacted)

    def _no_rows(self) -> DataFrame:
        return self.changes.read().drop("slot").limit(0)

    def _merged(self, sources: Sequence[str], *extra_aggs: str) -> str:
        """Build SQL that merges the rows of all `sources` by key and adds any `extra_aggs`."""
        stored_columns = self._no_rows().columns
        value_aggs = [
            f"{self.merge.get(name, f'max_by({quoted(name)}, batch_id)')} AS {quoted(name)}"
            for name in stored_columns
            if name not in (*self.keys, "batch_id")
        ]
        keys, columns = (
            ", ".join(map(quoted, names)) for names in (self.keys, stored_columns)
        )
        union_sql = " UNION ALL ".join(
            f"SELECT {columns} FROM {source}" for source in sources
        )
        return f"SELECT {', '.join([keys, *value_aggs, *extra_aggs])} FROM ({union_sql}) GROUP BY {keys}"
