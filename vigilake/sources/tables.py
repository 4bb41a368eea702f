"""Job output stored as plain Parquet or CSV tables, with atomic multi-table commits.

    <location>/<table>/load=7/...           overwritten or appended to; partitioned by commit version
    <location>/<table>/month=2024-03/...    updated by overwriting individual partitions

A table directory contains only current data, so any tool can read it. Spark writes to a staging directory, and
`publishing` moves the output to its final path. Each location supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilake.errors import DataError, MissingInputError
from vigilake.operators.guards import require_columns, require_equal
from vigilake.operators.profiling import observe_counts, duplicate_count
from vigilake.sources.publishing import (
    current_state,
    has_pending_moves,
    read_current_state,
)
from vigilake.sources.storage import commit_staged_folders
from vigilake.sources.text_csv import read_csv, write_csv
from vigilake.sources.workspace import create_literal_df, run_concurrently

LOAD, MONTH = "load", "month"


def _format_partition_dir(column: str, value: Any) -> str:
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def get_partition_values(rows: DataFrame, column: str = MONTH) -> set[Any]:
    """Collect the distinct values of a partition column. These are months or dates, so cardinality is low."""
    return {value for (value,) in rows.select(column).distinct().collect()}


@dataclass(frozen=True)
class TableLayout:
    """A table's partition columns (`folders`) and the sort columns within each file (`order`)."""

    folders: Sequence[str] = ()
    order: Sequence[str] = ()

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance to avoid small files and split skewed partitions across tasks, then apply the sort order."""
        rebalanced_df = rows.hint("rebalance", *self.folders) if self.folders else rows
        return (
            rebalanced_df.sortWithinPartitions(*self.folders, *self.order)
            if self.order
            else rebalanced_df
        )


FLAT = TableLayout()


class Snapshot:
    """The tables at a location and their commit metadata (`notes`). Version 0 has no tables."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._root = commit_staged_folders(spark, location)
        state = current_state(self._root)
        self.version: int = state.get("version", 0)
        self._history: str = state.get("history", "")
        self.notes: dict[str, Any] = state.get("notes", {})
        self.tables: dict[str, dict[str, Any]] = state.get("tables", {})

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    @property
    def bookmark(self) -> str:
        """A resume token for this version. It is not valid at other locations, or if this one is recreated."""
        return f"{self._history}@{self.version}"

    def version_at(self, bookmark: str | None) -> int:
        """Return the bookmark's version, or 0 to force a full reload if it is not in this location's history."""
        history_id, _, version = (bookmark or "@0").partition("@")
        return (
            int(version)
            if history_id == self._history and int(version) <= self.version
            else 0
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch has already been committed to the location."""
        return self.notes.get("batch_id", -1) >= batch_id

    def has_foreign(self, table: str) -> bool:
        """Return whether an externally written `<table>.parquet` exists at the location."""
        return (self._root / f"{table}.parquet").exists()

    def path(self, table: str) -> str:
        """Return the table's qualified path for direct reads. Raises `MissingInputError` if it does not exist."""
        path = self._root / (table if table in self else f"{table}.parquet")
        if not path.exists():
            raise MissingInputError(f"No table {table} at {self.location}")
        return path.qualified()

    def read(self, table: str) -> DataFrame:
        """Read the full table. Raises `MissingInputError` if it does not exist."""
        if table not in self:
            return self.spark.read.parquet(self.path(table))
        return self.read_folders(table).drop(self.tables[table]["by"])

    def read_folders(
        self, table: str, folders: Iterable[Any] | None = None
    ) -> DataFrame:
        """Read a table with its partition column. If `folders` is given, list and read only those partitions."""
        return self._read_below(self._root, table, folders)

    def added_since(self, table: str, version: int) -> DataFrame:
        """Return the rows appended after `version`."""
        return self.read_folders(table, range(version + 1, self.version + 1)).drop(LOAD)

    def replaced_since(self, table: str, version: int) -> bool:
        """Return whether the table was created or fully overwritten after `version`."""
        return self._entry(table)["begun"] > version

    def rows_written(self, table: str) -> int:
        """Return the number of rows written since the table was created or last fully overwritten.

        For an append-only table, this gives the row count without a scan.
        """
        return self._entry(table)["written"]

    def _entry(self, table: str) -> dict[str, Any]:
        if table not in self:
            raise MissingInputError(
                f"No job has published a table {table} at {self.location}"
            )
        return self.tables[table]

    def _read_below(
        self, root: commit_staged_folders, table: str, folders: Iterable[Any] | None
    ) -> DataFrame:
        metadata, base = self._entry(table), root / table
        schema = StructType.fromJson(metadata["schema"])
        base.require()
        paths = (
            [base]
            if folders is None
            else [
                base / _format_partition_dir(metadata["by"], value) for value in folders
            ]
        )
        locations = [path.location for path in paths if path.exists()]
        if not locations:
            return create_literal_df(self.spark, [], schema)
        if metadata["format"] == "csv":
            return read_csv(self.spark, locations, schema.names, basePath=base.location)
        return (
            self.spark.read.schema(schema)
            .option("basePath", base.location)
            .parquet(*locations)
            .select(schema.names)
        )


class StagedSnapshot(Snapshot):
    """The uncommitted next version of a location. Each table can be written once and read back before the commit."""

    def __init__(
        self, spark: SparkSession, location: str, staging: commit_staged_folders
    ) -> None:
        super().__init__(spark, location)
        self.version += 1
        self._history = self._history or uuid.uuid4().hex
        self._staging = staging
        # Maps each written table to its staged partition values, or None for a full overwrite.
        self._staged: dict[str, set[Any] | None] = {}

    def read_folders(
        self, table: str, folders: Iterable[Any] | None = None
    ) -> DataFrame:
        if table not in self._staged:
            return super().read_folders(table, folders)
        staged_df = self._read_below(self._staging, table, folders)
        changed_values = self._staged[table]
        if changed_values is None:
            return staged_df
        partition_col = F.col(self.tables[table]["by"])
        is_changed = F.coalesce(
            partition_col.isin(
                [value for value in changed_values if value is not None]
            ),
            F.lit(None in changed_values),
        )
        return super().read_folders(table, folders).filter(~is_changed).union(staged_df)

    def replace(
        self, table: str, rows: DataFrame, file_format: str = "parquet", by: str = LOAD
    ) -> int:
        """Overwrite the table and return the row count. `by` is the partition column."""
        return self._write(table, rows, None, by, file_format)

    def replace_all(
        self, tables: Mapping[str, DataFrame], by: str = LOAD
    ) -> dict[str, int]:
        """Overwrite several tables concurrently and return their row counts."""
        writes = (partial(self.replace, name, df, by=by) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def append(self, table: str, rows: DataFrame, layout: TableLayout = FLAT) -> int:
        """Append rows without rewriting existing files and return the number appended."""
        self._require_extensible(table, LOAD)
        return self._write(
            table, layout.arrange(rows), {self.version}, LOAD, inner=layout.folders
        )

    def insert_new(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        layout: TableLayout = FLAT,
    ) -> int:
        """Insert rows whose key is not in the table and return the number inserted. Evaluates `rows` twice.

        Existing keys are first semi-joined to the incoming keys, so a small increment does not shuffle them. An
        externally written table is migrated by copying its rows; its original files are left unchanged.
        """
        if table not in self and not self.has_foreign(table):
            return self.append(table, rows, layout)
        existing_df = self.read(table)
        require_columns(existing_df, rows.columns, f"The stored table {table}")
        matched_keys_df = existing_df.select(*key).join(
            rows.select(*key), list(key), "left_semi"
        )
        new_df = rows.join(matched_keys_df, list(key), "left_anti").select(
            *rows.columns
        )
        if table in self:
            return self.append(table, new_df, layout)
        num_existing, num_duplicates = existing_df.agg(
            F.count("*"), duplicate_count(key)
        ).first()
        require_equal(num_duplicates, 0, f"Repeated keys in the stored table {table}")
        combined_df = new_df.unionByName(existing_df.to(new_df.schema.toNullable()))
        return (
            self._write(
                table, layout.arrange(combined_df), None, LOAD, inner=layout.folders
            )
            - num_existing
        )

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: DataFrame,
        folders: set[Any],
        layout: TableLayout,
    ) -> None:
        """Delete existing rows that match `keys` and insert `rows`, within the partitions listed in `folders`.

        `layout` must have exactly one partition column, and `rows` must belong to the listed partitions. No other
        partition is read or written.
        """
        [by] = layout.folders
        self._require_extensible(table, by)
        if table in self:
            rows = rows.unionByName(
                self.read_folders(table, folders).join(keys, keys.columns, "left_anti")
            )
        self._write(
            table,
            layout.arrange(rows),
            folders,
            by,
            self.tables.get(table, {}).get("format", "parquet"),
        )

    def _require_extensible(self, table: str, by: str) -> None:
        if self.tables[table]["by"] != by if table in self else self.has_foreign(table):
            raise DataError(
                f"The table {table} at {self.location} has no folders by {by}; rebuild it first"
            )

    def _write(
        self,
        table: str,
        rows: DataFrame,
        folders: set[Any] | None,
        by: str,
        file_format: str = "parquet",
        inner: Sequence[str] = (),
    ) -> int:
        target = f"{self._staging.location}/{table}"
        schema = rows.schema.toNullable()
        if by == LOAD:
            target = f"{target}/{_format_partition_dir(LOAD, self.version)}"
            schema = schema.add(LOAD, "long")
        partition_cols = list(inner) if by == LOAD else [by]
        observed_df, observation = observe_counts(rows, row_count="true")
        if file_format == "csv":
            write_csv(observed_df, target, partition_cols)
        else:
            observed_df.write.partitionBy(partition_cols).parquet(target)
        row_count = observation.get["row_count"]

        if folders is None or table not in self:
            folders = None
            metadata = {
                "format": file_format,
                "schema": schema.jsonValue(),
                "by": by,
                "begun": self.version,
                "written": 0,
            }
            self.tables[table] = metadata
            if by != LOAD and not row_count and file_format == "parquet":
                # External readers infer the schema from a data file, so write one even for an empty table.
                rows.drop(by).limit(0).write.parquet(
                    f"{target}/{_format_partition_dir(by, None)}"
                )
        self.tables[table]["written"] += row_count
        self._staged[table] = (
            set() if by == LOAD and folders and not row_count else folders
        )
        return row_count

    def _publish(self) -> None:
        paths = []
        for table, partitions in self._staged.items():
            partition_col = self.tables[table]["by"]
            paths += (
                [table]
                if partitions is None
                else [
                    f"{table}/{_format_partition_dir(partition_col, value)}"
                    for value in partitions
                ]
            )
        state = {
            "version": self.version,
            "history": self._history,
            "notes": self.notes,
            "tables": self.tables,
        }
        read_current_state(
            self._root, self._staging.location.rpartition("/")[2], paths, state
        )
        self._staged.clear()


@contextmanager
def commit(
    spark: SparkSession, location: str, **notes: Any
) -> Iterator[StagedSnapshot]:
    """Commit all writes in the block atomically, recording `notes` as lineage metadata.

    If the block raises, the tables are unchanged. DataFrames read inside the block must be re-read after it exits.
    """
    root = commit_staged_folders(spark, location)
    with root.child_for_a_while(
        "_staging", keep_if=lambda: has_pending_moves(root)
    ) as staging:
        transaction = StagedSnapshot(spark, location, staging)
        transaction.notes |= notes
        yield transaction
        transaction._publish()


def publish_tables(
    spark: SparkSession, location: str, tables: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Overwrite the given tables in a single commit and return their row counts."""
    with commit(spark, location) as transaction:
        return transaction.replace_all(tables)


def write_table(rows: DataFrame, location: str, table: str) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads the committed data."""
    with commit(rows.sparkSession, location) as transaction:
        transaction.replace(table, rows)
    return transaction.read(table)


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read the current table, falling back to an externally written `<table>.parquet`. Raises if neither exists."""
    return Snapshot(spark, location).read(table)
