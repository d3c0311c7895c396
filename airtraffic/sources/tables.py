"""File-backed catalog tables and their write modes.

* `append` adds files.
* `replace_partitions` uses Spark's dynamic partition overwrite.
* `replace` writes a new version directory before pointing the table at it, so a failed rebuild leaves the old
  table readable.
* `consolidate` compacts selected partitions into one new subpartition each. The table location does not change,
  so running streams are not interrupted.

Files made obsolete by the last two are never deleted here; `superseded` lists their directories.

A table can be re-registered from its directory alone, so the jobs also work with a session-scoped catalog.
Tables created outside these jobs keep their own layout: they are appended to with a plain insert and replaced
with `saveAsTable`, so atomicity depends on the table format.
"""

import re
import secrets
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airtraffic.schemas import Columns, to_ddl
from airtraffic.sources import files
from airtraffic.sources.scratch import materialize_with_metrics

PUBLISHED_MARKER = "_PUBLISHED"
# Manifest file in a compacted subpartition that lists the subpartitions it replaces.
REPLACES_NOTE = "_REPLACES"
MOUNTED_COMMENT = "mounted read-only"
# Spark's directory label for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Writes with the same attempt ID share a temporary directory, so one could commit a killed write's leftover files.
_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"
_VERSION_FOLDER = re.compile(r"v\d{8}")
_NAMESPACE_NAME = re.compile(r"\w+(\.\w+)?")


class MissingTableError(LookupError):
    """Raised when reading a table that does not exist. `table` is its qualified name."""

    def __init__(self, table: str):
        super().__init__(f"the table {table} does not exist")
        self.table = table


@dataclass(frozen=True)
class Partition:
    """A partition column and the expression that derives it."""

    name: str
    kind: str
    value: Callable[[], Column]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: Columns
    partitions: tuple[Partition, ...] = ()
    writers_per_partition: int = 16


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Namespace:
    """A catalog schema (`name` or `catalog.name`), created if it does not exist.

    Tables and streaming checkpoints are stored under `location`, which defaults to the schema's catalog location.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        file_format: str = "parquet",
    ):
        if not _NAMESPACE_NAME.fullmatch(name):
            raise ValueError(f"not a namespace name: {name!r}")
        location = location and files.qualify_path(spark, location)
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {name}"
            + (f" LOCATION {_quote_sql_string(location)}" if location else "")
        )
        self.spark = spark
        self.name = name
        self.location = location or spark.catalog.getDatabase(name).locationUri
        self.file_format = file_format

    def table(self, spec: TableSpec) -> "Table":
        return Table(self, spec)

    def mount(self, spec: TableSpec, path: str) -> None:
        """Register existing unpartitioned Parquet files as a table that the jobs treat as read-only."""
        self.spark.sql(
            f"CREATE TABLE {self.name}.{spec.name} ({to_ddl(spec.columns)}) USING parquet "
            f"LOCATION {_quote_sql_string(files.qualify_path(self.spark, path))} COMMENT {_quote_sql_string(MOUNTED_COMMENT)}"
        )

    def progress_folder(self, stream_name: str) -> str:
        return f"{self.location}/stream_progress/{stream_name}"

    def superseded(self) -> list[str]:
        """List obsolete table directories, which are safe to delete once they have no active readers."""
        obsolete_paths = []
        for name in files.list_dir(self.spark, self.location):
            folder = f"{self.location}/{name}"
            if current := _current_version_path(self.spark, folder):
                obsolete_paths += [
                    version
                    for version in _list_versions(self.spark, folder)
                    if version < current
                ]
                obsolete_paths += [
                    f"{current}/{subpartition}"
                    for subpartition in _list_replaced_subpartitions(
                        self.spark, current
                    )
                ]
        return obsolete_paths


class Table:
    """A table in a namespace. Writes create it if it is missing; reads never do.

    Write methods return metrics: `rows`, the number of rows written, plus any aggregates passed as keyword arguments.
    Metrics are observed in the final stage of the write, where Spark counts a retried task only once.
    """

    def __init__(self, namespace: Namespace, spec: TableSpec):
        self.spec = spec
        self.name = f"{namespace.name}.{spec.name}"
        self._spark = namespace.spark
        self._format = namespace.file_format
        self._folder = f"{namespace.location}/{spec.name}"
        self._partition_names = [partition.name for partition in spec.partitions]

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self.name) or self.version() is not None

    def version(self) -> str | None:
        """Return the path of the latest published version, or None if there is none."""
        return _current_version_path(self._spark, self._folder)

    def is_foreign(self) -> bool:
        """Return whether the table exists but was not created by these jobs."""
        return self._is_foreign(self._comment())

    def created(self) -> "Table":
        """Return this table, creating it empty if it is missing. Used by jobs that read their own output."""
        self._resolve(create=True)
        return self

    def unregister(self) -> None:
        """Drop a table the jobs no longer maintain from the catalog, without deleting its files."""
        if not self.is_foreign():
            self._spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, including partition columns, optionally filtered by top-level partition label."""
        self._resolve(create=False)
        self._spark.catalog.refreshTable(self.name)
        df = self._spark.table(self.name)
        if partitions is None:
            return df
        partition_col = F.col(self._partition_names[0])
        matches_label = partition_col.isin(
            [label for label in partitions if label != NULL_PARTITION]
        )
        return df.filter(
            matches_label | partition_col.isNull()
            if NULL_PARTITION in partitions
            else matches_label
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the result of `scan` without the partition columns."""
        return self.scan(partitions).drop(*self._partition_names)

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream rows from new files in the current `version`. Rewritten rows are redelivered."""
        columns = self.read().columns
        return (
            files.stream_reader(self._spark, batch_bytes)
            .table(self.name)
            .select(*columns)
        )

    def partition_value(self) -> Column:
        """Return the expression for a row's top-level partition value."""
        return self.spec.partitions[0].value()

    def partition_label(self) -> Column:
        return partition_label(self.partition_value())

    def stored_partitions(self) -> set[str]:
        """Return the labels of the existing top-level partitions."""
        prefix = f"{self._partition_names[0]}="
        version = self.version()
        folders = files.list_dir(self._spark, version) if version else []
        return {
            folder.removeprefix(prefix)
            for folder in folders
            if folder.startswith(prefix)
        }

    def footprint(self, rows: DataFrame) -> dict[str, int]:
        """Count `rows` by top-level partition label."""
        return dict(rows.groupBy(self.partition_label()).count().collect())

    def balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows to limit the number of output files per partition.

        Each partition's rows are hashed into a few buckets. Spark coalesces small buckets and splits skewed ones.
        """
        writer_bucket = F.pmod(
            F.hash(*rows.columns), F.lit(self.spec.writers_per_partition)
        )
        bucketed_df = self._with_partitions(rows).withColumn("_writer", writer_bucket)
        return bucketed_df.hint("rebalance", *self._partition_names, "_writer").select(
            *rows.columns
        )

    def sorted_within_files(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Sort each task's rows, partition columns first, so the writer's own partition sort preserves the order."""
        return self._with_partitions(rows).sortWithinPartitions(
            *self._partition_names, *columns
        )

    def append(self, rows: DataFrame, **aggregates: Column) -> dict[str, Any]:
        return self._insert(rows, aggregates, overwrite=False)

    def replace_partitions(
        self, rows: DataFrame, **aggregates: Column
    ) -> dict[str, Any]:
        """Overwrite only the partitions present in `rows`, which may be derived from this table."""
        if not self.spec.partitions:
            raise ValueError(f"{self.name} has no partitions")
        return self._insert(rows, aggregates, overwrite=True)

    def replace(
        self,
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        **aggregates: Column,
    ) -> dict[str, Any]:
        """Replace the data and schema. `check` validates the new files first; if it raises, the old table is kept."""
        if self._is_foreign(self._writable(self._comment())):
            return self._overwrite_foreign(rows, check, aggregates)
        rows, observation = _attach_observation(self._with_partitions(rows), aggregates)
        version = _next_version_path(self._spark, self._folder)
        rows.write.format(self._format).partitionBy(*self._partition_names).save(
            version
        )
        if check:
            check(
                self._spark.read.format(self._format).schema(rows.schema).load(version)
            )
        files.touch(self._spark, f"{version}/{PUBLISHED_MARKER}")
        self._register(version, dict(rows.dtypes))
        return observation.get

    def consolidate(self, rows: DataFrame, check: Callable[[DataFrame], None]) -> None:
        """Compact a table with two partition levels: the new subpartitions in `rows` replace their existing siblings.

        The data is staged and validated by `check`. Each subpartition is committed with a single rename and contains a
        manifest of those it replaces, so the current rows can be determined from the directories after a failure.
        """
        version = self.version()
        rows = self._with_partitions(rows)
        staging = f"{version}/_staging-{secrets.token_hex(8)}"
        rows.write.format(self._format).partitionBy(*self._partition_names).save(
            staging
        )
        staged = _list_subpartitions(self._spark, staging)
        replaced = []
        for subpartition in staged:
            partition = subpartition.partition("/")[0]
            existing = [
                f"{partition}/{name}"
                for name in files.list_dir(self._spark, f"{version}/{partition}")
            ]
            files.write_text(
                self._spark,
                f"{staging}/{subpartition}/{REPLACES_NOTE}",
                "\n".join(existing),
            )
            replaced += existing
        check(
            self._spark.read.format(self._format)
            .schema(rows.schema)
            .load(f"{staging}/*=*", basePath=staging)
        )
        for subpartition in staged:
            files.rename(
                self._spark, f"{staging}/{subpartition}", f"{version}/{subpartition}"
            )
        self._spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(_partition_clause, staged))}"
        )
        _drop_partitions(self._spark, self.name, replaced)

    def _with_partitions(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {
                p.name: p.value()
                for p in self.spec.partitions
                if p.name not in rows.columns
            }
        )

    def _insert(
        self, rows: DataFrame, aggregates: dict[str, Column], overwrite: bool
    ) -> dict[str, Any]:
        is_foreign = self._is_foreign(self._writable(self._resolve(create=True)))
        if is_foreign and overwrite:
            raise ValueError(f"{self.name} is not partitioned by these jobs")
        # A streaming query writes through its own session, whose cached table metadata may be stale.
        session = rows.sparkSession
        session.catalog.refreshTable(self.name)
        aligned_df = self._with_partitions(rows).select(
            *session.table(self.name).columns
        )
        rows, observation = _attach_observation(aligned_df, aggregates)
        attempt_option = f"'{_ATTEMPT_OPTION}' = {secrets.randbits(31)}"
        mode = "OVERWRITE" if overwrite else "INTO"
        session.sql(
            f"INSERT {mode} {self.name} WITH ({attempt_option}) SELECT * FROM {{rows}}",
            rows=rows,
        )
        return observation.get

    def _overwrite_foreign(
        self,
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None,
        aggregates: dict[str, Column],
    ) -> dict[str, Any]:
        """Materialize `rows` before overwriting, since they may depend on the table and `saveAsTable` drops it first."""
        materialized_df, metrics = materialize_with_metrics(
            rows, rows=F.count("*"), **aggregates
        )
        if check:
            check(materialized_df)
        materialized_df.write.saveAsTable(
            self.name, self._format, "overwrite", overwriteSchema=True
        )
        return metrics

    def _comment(self) -> str | None:
        """Return the table comment (the version path for the jobs' own tables), or None if it is not in the catalog."""
        catalog = self._spark.catalog
        return (
            (catalog.getTable(self.name).description or "")
            if catalog.tableExists(self.name)
            else None
        )

    def _is_foreign(self, comment: str | None) -> bool:
        return comment is not None and not comment.startswith(f"{self._folder}/")

    def _writable(self, comment: str | None) -> str | None:
        """Return `comment`, or raise if the table is mounted or maintained by these jobs at another location."""
        maintained_elsewhere = self._is_foreign(comment) and _VERSION_FOLDER.fullmatch(
            comment.rpartition("/")[2]
        )
        if comment == MOUNTED_COMMENT or maintained_elsewhere:
            raise ValueError(f"{self.name} is read-only here: {comment}")
        return comment

    def _resolve(self, create: bool) -> str:
        """Point the catalog at the latest published version if these jobs own the table; return the table comment."""
        comment = self._comment()
        if self._is_foreign(comment):
            return comment
        version = self.version()
        if version is None:
            if not create:
                raise MissingTableError(self.name)
            # Use version 0 so the empty table cannot shadow an initial rebuild that is still in progress.
            version = _version_path(self._folder, 0)
            files.touch(self._spark, f"{version}/{PUBLISHED_MARKER}")
        if version != comment:
            self._register(
                version,
                {**self.spec.columns, **{p.name: p.kind for p in self.spec.partitions}},
            )
        return version

    def _register(self, version: str, columns: Columns) -> None:
        if not self._spark.catalog.tableExists(self.name):
            self._create(self.name, version, columns)
        elif not self._partition_names and self._spark.table(self.name).dtypes == list(
            columns.items()
        ):
            self._spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_quote_sql_string(version)}"
            )
            self._spark.sql(
                f"COMMENT ON TABLE {self.name} IS {_quote_sql_string(version)}"
            )
        else:
            # Fully register the new table before swapping it in. The old one is external, so DROP keeps its files.
            staging_table = f"{self.name}_{secrets.token_hex(4)}"
            self._create(staging_table, version, columns)
            self._spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self._spark.sql(
                f"ALTER TABLE {staging_table} RENAME TO {'.'.join(self.name.split('.')[-2:])}"
            )

    def _create(self, name: str, version: str, columns: Columns) -> None:
        partitioning = (
            f"PARTITIONED BY ({', '.join(self._partition_names)})"
            if self._partition_names
            else ""
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(columns)}) USING {self._format} {partitioning} "
            f"OPTIONS (partitionOverwriteMode 'dynamic') LOCATION {_quote_sql_string(version)} COMMENT {_quote_sql_string(version)}"
        )
        if self._partition_names:
            self._spark.catalog.recoverPartitions(name)
            _drop_partitions(
                self._spark, name, _list_replaced_subpartitions(self._spark, version)
            )


def partition_label(value: Column) -> Column:
    """Format a partition value as it appears in the directory name."""
    return F.coalesce(value.cast("string"), F.lit(NULL_PARTITION))


def _partition_clause(subpartition: str) -> str:
    levels = (level.split("=") for level in subpartition.split("/"))
    values = (
        f"{name} = {'NULL' if label == NULL_PARTITION else _quote_sql_string(unquote(label))}"
        for name, label in levels
    )
    return f"PARTITION ({', '.join(values)})"


def _list_subpartitions(spark: SparkSession, folder: str) -> list[str]:
    """List second-level partitions as paths relative to `folder`."""
    return [
        "/".join(path.split("/")[-2:])
        for path in files.glob_paths(spark, folder, "*=*/*=*")
    ]


def _list_replaced_subpartitions(spark: SparkSession, version: str) -> list[str]:
    """List subpartitions replaced by compaction whose directories still exist."""
    manifests = files.glob_paths(spark, version, f"*=*/*=*/{REPLACES_NOTE}")
    replaced = {
        line
        for manifest in manifests
        for line in files.read_text(spark, manifest).splitlines()
    }
    return (
        sorted(replaced.intersection(_list_subpartitions(spark, version)))
        if replaced
        else []
    )


def _drop_partitions(
    spark: SparkSession, table: str, subpartitions: Collection[str]
) -> None:
    """Drop subpartitions from the catalog. The table is external, so their files are not deleted."""
    if subpartitions:
        spark.sql(
            f"ALTER TABLE {table} DROP IF EXISTS {', '.join(map(_partition_clause, subpartitions))}"
        )


def _version_path(table_folder: str, version_number: int) -> str:
    return f"{table_folder}/v{version_number:08d}"


def _list_versions(spark: SparkSession, table_folder: str) -> list[str]:
    return [
        f"{table_folder}/{name}"
        for name in files.list_dir(spark, table_folder)
        if _VERSION_FOLDER.fullmatch(name)
    ]


def _current_version_path(spark: SparkSession, table_folder: str) -> str | None:
    newest_first = reversed(_list_versions(spark, table_folder))
    return next(
        (
            version
            for version in newest_first
            if files.exists(spark, f"{version}/{PUBLISHED_MARKER}")
        ),
        None,
    )


def _next_version_path(spark: SparkSession, table_folder: str) -> str:
    latest = max(
        (
            int(version.rpartition("/v")[2])
            for version in _list_versions(spark, table_folder)
        ),
        default=0,
    )
    return _version_path(table_folder, latest + 1)


def _attach_observation(
    rows: DataFrame, aggregates: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_cols = (expr.alias(name) for name, expr in aggregates.items())
    return (
        rows.observe(observation, F.count("*").alias("rows"), *metric_cols),
        observation,
    )
