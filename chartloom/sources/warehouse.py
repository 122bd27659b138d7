"""Catalog tables under a single warehouse location, and their write operations.

Tables are plain Parquet, so each supports only one writer at a time. A write rewrites only the
affected partitions, and Spark commits them after the whole write has succeeded.
"""

import posixpath
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.runtime import new_scratch_path, small_splits
from chartloom.schemas import Schema, to_ddl

# A load is shuffled if its average file would be too small or its largest task too large.
# Using the average tolerates the few small files caused by late-arriving rows.
MIN_FILE_ROWS = 20_000
MAX_TASK_ROWS = 4_000_000


@dataclass(frozen=True)
class TableSpec:
    """A table's namespace, name, schema and file layout.

    ``partition_by`` is a date or small integer column, which keeps the partition count low.
    ``sort_by`` sorts the rows in each file, enabling data skipping for filters on those columns.
    """

    namespace: str
    name: str
    schema: Schema
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()


def _null_safe_join_condition(keys: Iterable[str]) -> list[Column]:
    return [F.expr(f"candidate.`{key}` <=> excluded.`{key}`") for key in keys]


def _null_safe_anti_join(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` on all columns of ``excluded_df``, using null-safe equality."""
    condition = _null_safe_join_condition(excluded_df.columns)
    return df.alias("candidate").join(
        excluded_df.alias("excluded"), condition, "left_anti"
    )


def _parse_partition_value(file: str) -> str:
    return _normalize_path(file).split("/")[-2].split("=", 1)[1]


@dataclass(frozen=True)
class Table:
    """A table in the session's catalog.

    Methods that merge rows evaluate their input more than once, so pass a DataFrame that is
    materialized or cheap to recompute.

    Rows are shuffled by the partition column before writing, unless ``arranged`` is set. In that
    case each task writes one file per table partition it holds, so it should hold only a few.
    """

    spark: SparkSession
    name: str
    spec: TableSpec

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Refresh and read the table, optionally filtered to ``partitions``."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name).select(*self.spec.schema)
        if partitions is None:
            return df
        return df.filter(F.col(self.spec.partition_by).isin(list(partitions)))

    def partitions(self) -> set[str]:
        """Return the catalog's partition values as strings, without reading any data."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {entry.split("=", 1)[1] for (entry,) in partition_rows}

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._insert(f"INTO {self.name}", df)

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are not yet in their partition, using null-safe equality."""
        if not self.partitions():
            return df
        return _null_safe_anti_join(
            df, self.read(self._partitions_of(df)).select(*keys)
        )

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only the :meth:`missing` rows of ``df``, making the write idempotent."""
        self.append(self.missing(df, keys))

    def overwrite(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the entire table with ``df``."""
        if self.spec.partition_by:
            self.replace_partitions(self.partitions(), df, arranged)
        else:
            self._insert(f"OVERWRITE {self.name}", df, arranged)

    def load(self, df: DataFrame) -> None:
        """:meth:`overwrite` a partitioned table, skipping the shuffle if ``df`` is well clustered.

        The check scans the partition column first. Non-file sources skip it and are read only once.
        """
        with small_splits(df.sparkSession):
            self.overwrite(df, arranged=bool(df.inputFiles()) and self._is_arranged(df))

    def replace_partitions(
        self, partitions: Iterable, df: DataFrame, arranged: bool = False
    ) -> None:
        """Overwrite ``partitions`` with ``df``, clearing those that receive no rows.

        ``df`` is computed and written once; the partitions to clear are those with no new files.
        """
        existing_partitions = self.partitions() & set(map(str, partitions))
        old_files = self._files(existing_partitions)
        self.swap_in(df, arranged)
        self.clear_partitions(
            existing_partitions
            - set(
                map(
                    _parse_partition_value, self._files(existing_partitions) - old_files
                )
            )
        )

    def overwrite_in_order(
        self, df: DataFrame, order_by: Sequence[Column | str]
    ) -> None:
        """Overwrite an unpartitioned table with ``df``, globally sorted in file name order."""
        self._write(
            f"OVERWRITE {self.name}", df.select(*self.spec.schema).orderBy(*order_by)
        )

    def replace_groups(self, group_keys_df: DataFrame, df: DataFrame) -> None:
        """Delete existing rows that match ``group_keys_df`` on its columns, then insert ``df``.

        The group keys must include the partition column, and every new row must belong to a group.
        """
        existing_partitions = self.partitions()
        if not existing_partitions:
            self.append(df)
            return
        affected_partitions = self._partitions_of(group_keys_df)
        df = _null_safe_anti_join(
            self.read(affected_partitions), group_keys_df
        ).unionByName(df.select(*self.spec.schema))
        self._replace(existing_partitions & set(map(str, affected_partitions)), df)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys``. A key must always map to the same partition."""
        df = df.select(*self.spec.schema)
        if self.partitions():
            existing_df = self.read(self._partitions_of(df))
            df = _null_safe_anti_join(existing_df, df.select(*keys)).unionByName(df)
        self.swap_in(df)

    def swap_in(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        target = f"OVERWRITE {self.name} WITH (partitionOverwriteMode = 'dynamic')"
        self._insert(target, df, arranged)

    def clear_partitions(self, partitions: Iterable) -> None:
        """Delete all rows in ``partitions`` and drop them from the catalog."""
        empty_query = (
            f"SELECT {', '.join(['NULL'] * (len(self.spec.schema) - 1))} WHERE false"
        )
        for value in sorted(map(str, partitions)):
            partition = f"PARTITION ({self.spec.partition_by} = :value)"
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {partition} {empty_query}",
                {"value": value},
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {partition}", {"value": value}
            )

    def _replace(self, existing_partitions: set[str], df: DataFrame) -> None:
        stale_partitions = existing_partitions and existing_partitions - set(
            map(str, self._partitions_of(df))
        )
        self.swap_in(df)
        self.clear_partitions(stale_partitions)

    def _partitions_of(self, df: DataFrame) -> list:
        return [
            value for (value,) in df.select(self.spec.partition_by).distinct().collect()
        ]

    def _files(self, partitions: set[str]) -> set[str]:
        if not partitions:
            return set()
        partition_filter = F.col(self.spec.partition_by).cast("string").isin(partitions)
        return set(self.read().filter(partition_filter).inputFiles())

    def _is_arranged(self, df: DataFrame) -> bool:
        partition_col = F.col(self.spec.partition_by).alias("partition")
        n_rows, n_files, largest_task_rows = (
            df.select(F.spark_partition_id().alias("task"), partition_col)
            .groupBy("task")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct("partition").alias("n_files"),
            )
            .agg(F.sum("n_rows"), F.sum("n_files"), F.max("n_rows"))
            .first()
        )
        return (
            bool(n_rows)
            and n_rows >= n_files * MIN_FILE_ROWS
            and largest_task_rows <= MAX_TASK_ROWS
        )

    def _insert(self, target: str, df: DataFrame, arranged: bool = False) -> None:
        spec = self.spec
        partition_cols = [spec.partition_by] if spec.partition_by else []
        df = df.select(*spec.schema)
        if not arranged:
            # Rebalancing gives a small partition one file and spreads a large one over many tasks.
            df = df.hint("rebalance", *partition_cols)
        if spec.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *spec.sort_by)
        self._write(target, df)

    def _write(self, target: str, df: DataFrame) -> None:
        df.sparkSession.sql(f"INSERT {target} BY NAME SELECT * FROM {{rows}}", rows=df)


def _normalize_path(location: str) -> str:
    return posixpath.normpath(unquote(urlparse(location).path))


class Warehouse:
    """The namespaces and tables stored under ``location``, each created on first use.

    ``prefix`` is prepended to namespace names so that several warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = "") -> None:
        if prefix and not prefix.isidentifier():
            raise ValueError(f"The prefix {prefix!r} is not a plain identifier.")
        self.spark = spark
        self.location = (
            location.rstrip("/")
            if urlparse(location).scheme
            else posixpath.abspath(location)
        )
        self.prefix = prefix
        self._opened: dict[tuple[str, str], Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, isolated warehouse in the cluster's shared scratch directory."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def namespace(self, name: str) -> str:
        """Create the namespace if it does not exist and return its name in the catalog."""
        qualified_name = self.prefix + name
        location = f"{self.location}/{name}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {qualified_name} LOCATION :location",
            {"location": location},
        )
        actual_location = self.spark.catalog.getDatabase(qualified_name).locationUri
        if _normalize_path(actual_location) != _normalize_path(location):
            raise ValueError(
                f"{qualified_name} already belongs to {actual_location}; choose another prefix."
            )
        return qualified_name

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, creating it on first use."""
        key = (spec.namespace, spec.name)
        if key not in self._opened:
            self._opened[key] = self.create_table(spec)
        return self._opened[key]

    def create_table(self, spec: TableSpec) -> Table:
        """Create the table and its namespace if they do not exist, preserving existing data."""
        name = f"{self.namespace(spec.namespace)}.{spec.name}"
        create_sql = (
            f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(spec.schema)}) USING parquet"
        )
        if spec.partition_by:
            create_sql += f" PARTITIONED BY ({spec.partition_by})"
        try:
            self.spark.sql(create_sql)
        except PySparkException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            # Register files written by an earlier session whose catalog was not persisted.
            location = f"{self.location}/{spec.namespace}/{spec.name}"
            self.spark.sql(f"{create_sql} LOCATION :location", {"location": location})
            if spec.partition_by:
                self.spark.catalog.recoverPartitions(name)
        return Table(self.spark, name, spec)

    def create_view(self, namespace: str, name: str, query: str) -> DataFrame:
        """Create or replace a view defined by ``query`` and return it as a DataFrame."""
        view = f"{self.namespace(namespace)}.{name}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        return self.spark.table(view)

    def stream_position(self, job: str) -> str:
        """Return the checkpoint location for the streaming job ``job``."""
        return f"{self.location}/streams/{job}"
