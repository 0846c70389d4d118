"""The layered warehouse: Parquet tables and views in the catalog schemas raw, stg and mart.

All tables are external and their files are the source of truth, so jobs resume correctly with
either a persistent metastore or an in-memory catalog. Each table supports only one writer at a
time.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wardflow.functions.names import quoted, quote_sql_string
from wardflow.sources.files import Folder
from wardflow.sources.scratch import unique_run_path

DEFAULT_SCHEMA = "public"
# How long a superseded version of a mart stays readable.
DEFAULT_RETENTION = timedelta(minutes=15)

# Versions alternate between these files, so the latest committed manifest is never overwritten.
_MANIFESTS = ("_published-even.json", "_published-odd.json")
_MARK_SUCCESS_CONF_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a row count metric named `rows`, populated by the DataFrame's next write."""
    observation = Observation()
    return rows.observe(observation, F.count("*").alias("rows")), observation


@dataclass(frozen=True)
class Warehouse:
    """Names and locations of the raw, staging and mart layers.

    Schema names are used verbatim, and None means `public`. `suffix` is appended to every table
    and view name, so that test runs can share a catalog with production.
    """

    spark: SparkSession
    root: str
    raw_schema: str | None = "raw"
    staging_schema: str | None = "stg"
    mart_schema: str | None = "mart"
    suffix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse in the shared directory, isolated from other runs."""
        return cls(
            spark,
            unique_run_path(spark, "warehouse"),
            suffix=f"_{uuid.uuid4().hex[:12]}",
        )

    def table(self, name: str, schema: str | None = None) -> Table:
        """Return a table in the given schema."""
        return Table(self, schema, name)

    def view(self, name: str, schema: str | None = None) -> View:
        """Return a view in the given schema."""
        return View(self, schema, name)

    def raw(self, name: str) -> Table:
        """Return a table in the raw layer."""
        return Table(self, self.raw_schema, name)

    def staging(self, name: str) -> View:
        """Return a view in the staging layer."""
        return View(self, self.staging_schema, name)

    def mart(self, name: str, retention: timedelta = DEFAULT_RETENTION) -> Snapshot:
        """Return a mart table whose superseded versions stay readable for `retention`."""
        return Snapshot(self, self.mart_schema, name, retention)

    def view_names(self) -> list[str]:
        """List the qualified names of all views in the three layers and the default schema."""
        schemas = {
            self.raw_schema,
            self.staging_schema,
            self.mart_schema,
            DEFAULT_SCHEMA,
        } - {None}
        pattern = quote_sql_string(f"*{self.suffix}")
        return [
            f"{quoted(schema)}.{quoted(view.viewName)}"
            for schema in sorted(schemas)
            if self.spark.catalog.databaseExists(quoted(schema))
            for view in self.spark.sql(
                f"SHOW VIEWS IN {quoted(schema)} LIKE {pattern}"
            ).collect()
            if not view.isTemporary
        ]


class Relation:
    """Base class for catalog tables and views."""

    def __init__(self, warehouse: Warehouse, schema: str | None, name: str) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.schema = schema or DEFAULT_SCHEMA
        self.short_name = name + warehouse.suffix
        self.name = f"{quoted(self.schema)}.{quoted(self.short_name)}"
        self.location = f"{warehouse.root}/{self.schema}/{self.short_name}"

    def is_registered(self) -> bool:
        """Return whether the relation exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the relation as a DataFrame."""
        return self.spark.table(self.name)

    def _create_schema(self) -> None:
        location = self._location_sql(f"{self.warehouse.root}/{self.schema}")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(self.schema)} {location}")

    def _register(
        self,
        path: str,
        table_schema: StructType | None = None,
        partition_cols: Sequence[str] = (),
    ) -> None:
        """Register an external Parquet table at `path`, inferring the schema if none is given."""
        ddl = (
            f"({table_schema.toNullable().toDDL()}) USING parquet"
            if table_schema
            else "USING parquet"
        )
        if partition_cols:
            ddl += f" PARTITIONED BY ({', '.join(map(quoted, partition_cols))})"
        self._create_schema()
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(f"CREATE TABLE {self.name} {ddl} {self._location_sql(path)}")

    def _location_sql(self, path: str) -> str:
        # The catalog would resolve a relative path against its own directory, unlike the writers.
        return f"LOCATION {quote_sql_string(Folder(self.spark, path).absolute())}"


class View(Relation):
    """A catalog view, which always reflects the current data in its underlying tables."""

    def publish(self, query: str) -> None:
        """Create the view or replace its definition."""
        self._create_schema()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")


class Table(Relation):
    """A table that is written in place. Every write returns the number of rows written."""

    def read(self) -> DataFrame:
        """Read the table, re-registering files from an earlier session if needed."""
        if not self.is_registered():
            is_partitioned = bool(Folder(self.spark, self.location).names("*=*"))
            if not (is_partitioned or self.is_written()):
                raise FileNotFoundError(
                    f"{self.name} has no finished write in {self.location}"
                )
            self._register(self.location)
            self._refresh(is_partitioned)
        return super().read()

    def is_written(self) -> bool:
        """Return whether a `replace` or `append` has completed, in this or an earlier session."""
        return bool(Folder(self.spark, self.location).names("_SUCCESS"))

    def count(self) -> int:
        """Return the table's row count."""
        return self.read().count()

    def partition_columns(self) -> list[str]:
        """Return the names of the table's partition columns."""
        self.read()
        columns = self.spark.catalog.listColumns(self.name)
        return [column.name for column in columns if column.isPartition]

    def beside(self, name_suffix: str) -> Table:
        """Return a table in the same schema, named after this one with `name_suffix` appended."""
        name = self.short_name.removesuffix(self.warehouse.suffix)
        return Table(self.warehouse, self.schema, f"{name}_{name_suffix}")

    def rediscover(self) -> None:
        """Sync the catalog's partition metadata with the partition directories in storage."""
        self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")

    def drop(self) -> None:
        """Drop the table and all dependent warehouse views from the catalog."""
        if self.is_registered():
            for view in list(filter(self._is_read_by, self.warehouse.view_names())):
                self.spark.sql(f"DROP VIEW {view}")
            self.spark.sql(f"DROP TABLE {self.name}")

    def replace(self, rows: DataFrame, partition_cols: Sequence[str] = ()) -> int:
        """Overwrite the table's data and schema."""
        row_count = _write(rows, self.location, partition_cols)
        self._register(self.location, rows.schema, partition_cols)
        self._refresh(bool(partition_cols))
        return row_count

    def append(self, rows: DataFrame) -> int:
        """Append rows, creating the table if it doesn't exist. Columns are matched by name."""
        if not (self.is_registered() or self.is_written()):
            return self.replace(rows)
        existing_df = self.read()
        if dict(existing_df.dtypes) != dict(rows.dtypes):
            raise ValueError(
                f"{self.name} has columns {existing_df.dtypes}, not {rows.dtypes}"
            )
        rows, observation = observe_row_count(
            rows.select(*map(quoted, existing_df.columns))
        )
        rows.write.insertInto(self.name)
        return observation.get["rows"]

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_cols: Sequence[str],
        max_records_per_file: int = 0,
    ) -> int:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite).

        Setting `max_records_per_file` skips the rebalance and caps each file's row count.
        """
        row_count = _write(
            rows, self.location, partition_cols, "dynamic", max_records_per_file
        )
        self._announce(rows.schema, partition_cols)
        return row_count

    def replace_partition(self, rows: DataFrame, column: str, value: int | date) -> int:
        """Overwrite the partition `column=value` with `rows`.

        No other partition is listed, so the cost doesn't grow as partitions accumulate.
        """
        row_count = _write(rows, f"{self.location}/{column}={value}")
        if self.is_registered():
            partition_spec = f"PARTITION ({quoted(column)} = '{value}')"
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_spec}"
            )
        else:
            partition_value = lit(value).cast(
                "date" if isinstance(value, date) else "bigint"
            )
            self._announce(rows.withColumn(column, partition_value).schema, [column])
        return row_count

    def _announce(
        self, table_schema: StructType, partition_cols: Sequence[str]
    ) -> None:
        if not self.is_registered():
            self._register(self.location, table_schema, partition_cols)
        self._refresh(bool(partition_cols))

    def _refresh(self, is_partitioned: bool) -> None:
        if is_partitioned:
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    def _is_read_by(self, view: str) -> bool:
        # Spark has no CASCADE, but a view's resolved plan lists all its transitive dependencies.
        try:
            (plan,) = self.spark.sql(f"EXPLAIN EXTENDED TABLE {view}").first()
        except AnalysisException:
            return False
        name = f"{self.schema}.{self.short_name}"
        pattern = rf"SubqueryAlias \w+\.{re.escape(name)}$"
        return bool(
            re.search(pattern, plan.replace("`", ""), re.IGNORECASE | re.MULTILINE)
        )


class Snapshot(Relation):
    """A versioned table that stays readable during a full refresh.

    Each version is written to a new directory, or reuses one superseded more than `retention` ago.
    Writing the manifest commits the version, and only then is the catalog updated. The manifest
    also stores the writer's metadata (`notes`), such as which loads are included, so data and
    metadata are committed atomically.
    """

    def __init__(
        self, warehouse: Warehouse, schema: str | None, name: str, retention: timedelta
    ) -> None:
        super().__init__(warehouse, schema, name)
        self.retention = retention

    def notes(self) -> dict[str, Any]:
        """Return the current version's metadata, including its `rows` count, or {} if unpublished."""
        latest_manifest = self._newest()
        return latest_manifest["notes"] if latest_manifest else {}

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame stays valid for `retention` once superseded."""
        latest_manifest = self._newest()
        if not latest_manifest:
            if not self.is_registered():
                raise FileNotFoundError(
                    f"{self.name} has no published version in {self.location}"
                )
            return super().read()
        reader = self.spark.read.schema(StructType.fromJson(latest_manifest["columns"]))
        return reader.parquet(self._path(latest_manifest["folder"]))

    def declare(self, table_schema: StructType) -> None:
        """Register the current version in the catalog, or an empty table if there is none yet."""
        if latest_manifest := self._newest():
            self._serve(latest_manifest)
        elif not self.is_registered():
            empty_dir = Folder(self.spark, f"{self.location}/empty")
            empty_dir.create()
            self._register(empty_dir.path, table_schema)

    def publish(self, rows: DataFrame, /, **notes: Any) -> int:
        """Publish a new version and return its row count. `rows` may derive from the current one."""
        version, retired = 0, {}
        if latest_manifest := self._newest():
            # An interrupted run may have left the catalog pointing at the directory about to be reused.
            self._serve(latest_manifest)
            version, retired = (
                latest_manifest["version"] + 1,
                latest_manifest["retired"],
            )
        cutoff = time.time() - self.retention.total_seconds()
        folder = next(
            (name for name, retired_at in retired.items() if retired_at <= cutoff),
            f"v{version}",
        )
        row_count = _write(rows, self._path(folder))
        retired.pop(folder, None)
        if latest_manifest:
            retired[latest_manifest["folder"]] = time.time()
        manifest = {
            "version": version,
            "folder": folder,
            "retired": retired,
            "columns": rows.schema.toNullable().jsonValue(),
            "notes": {**notes, "rows": row_count},
        }
        Folder(self.spark, self.location).write_json(_MANIFESTS[version % 2], manifest)
        self._serve(manifest)
        return row_count

    def _path(self, folder: str) -> str:
        return f"{self.location}/{folder}"

    def _newest(self) -> dict[str, Any] | None:
        manifests = filter(
            None, map(Folder(self.spark, self.location).read_json, _MANIFESTS)
        )
        return max(manifests, key=lambda manifest: manifest["version"], default=None)

    def _serve(self, manifest: dict[str, Any]) -> None:
        path = self._path(manifest["folder"])
        table_schema = StructType.fromJson(manifest["columns"])
        if (
            self.is_registered()
            and super().read().schema.simpleString() == table_schema.simpleString()
        ):
            self.spark.sql(f"ALTER TABLE {self.name} SET {self._location_sql(path)}")
        else:
            self._register(path, table_schema)


def _write(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str] = (),
    overwrite_mode: str = "static",
    max_records_per_file: int = 0,
) -> int:
    """Overwrite all of `path` or, in dynamic mode, only the partitions present in `rows`."""
    options = {"partitionOverwriteMode": overwrite_mode, _MARK_SUCCESS_CONF_KEY: True}
    if max_records_per_file:
        options["maxRecordsPerFile"] = max_records_per_file
    elif partition_cols:
        # Rebalance to write one file per small partition and split large ones across tasks.
        rows = rows.hint("rebalance", *partition_cols)
    rows, observation = observe_row_count(rows)
    rows.write.options(**options).partitionBy(*partition_cols).parquet(
        path, mode="overwrite"
    )
    return observation.get["rows"]
