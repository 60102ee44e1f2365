"""Versioned outputs that are published atomically by committing a manifest.

Spark writes each result to its own directory, which becomes current only when a new manifest is committed.
A failed job therefore leaves the previous version intact, and a table can be replaced by a query that reads
it. Files are never overwritten or deleted. Each output supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from platewatch.operators.rows import union_all
from platewatch.session import new_scratch_path
from platewatch.sources import files
from platewatch.sources.inputs import get_table_path


@dataclass(frozen=True)
class Output:
    """An output location whose latest manifest defines the current version."""

    spark: SparkSession
    path: str

    def _manifest_names(self) -> list[str]:
        return files.list_names(self.spark, f"{self.path}/manifests")

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._manifest_names())

    def manifest(self) -> dict[str, Any]:
        """Read the latest manifest."""
        names = self._manifest_names()
        if not names:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return json.loads(
            files.read_text(self.spark, f"{self.path}/manifests/{names[-1]}")
        )

    def version(self) -> int:
        """Return the latest version number, or 0 if nothing has been published."""
        names = self._manifest_names()
        return int(names[-1].removesuffix(".json")) if names else 0

    def commit(self, manifest: dict[str, Any]) -> None:
        """Commit a manifest as the next version."""
        path = f"{self.path}/manifests/{self.version() + 1:010d}.json"
        files.write_text(self.spark, path, json.dumps(manifest, indent=1))

    def new_folder(self) -> str:
        """Return a new data directory path, invisible to readers until a manifest references it."""
        return files.qualify_path(
            self.spark, f"{self.path}/data/{files.generate_unique_name()}"
        )

    @contextmanager
    def publishing(self, **metadata: Any) -> Iterator[str]:
        """Yield a new data directory and, if the block succeeds, commit it with `metadata` in its manifest."""
        output_dir = self.new_folder()
        yield output_dir
        self.commit({"folder": output_dir, **metadata})

    def folder(self) -> str:
        """Return the most recently published data directory."""
        return self.manifest()["folder"]


def _merge_schemas(table_schema: StructType, incoming_schema: StructType) -> StructType:
    """Append new incoming columns to the table schema. Raise a ValueError if an existing column's type differs."""
    existing_types = {
        field.name: field.dataType.simpleString() for field in table_schema
    }
    for field in incoming_schema:
        incoming_type = field.dataType.simpleString()
        if existing_types.get(field.name, incoming_type) != incoming_type:
            raise ValueError(
                f"column {field.name} is {existing_types[field.name]} in the table but {incoming_type} in the new rows"
            )
    return StructType(
        [
            *table_schema,
            *(field for field in incoming_schema if field.name not in existing_types),
        ]
    )


class _TableState(NamedTuple):
    """The contents of a table manifest. Each part has a `folder` and, if written partitioned, a `partition`."""

    schema: StructType
    parts: list[dict[str, Any]]
    partition_by: str | None = None

    def partition(self) -> Column:
        return expr(self.partition_by).cast("string")


@dataclass(frozen=True)
class Table(Output):
    """A Parquet table defined by a schema and a list of data directories.

    `subfolder` is an optional expression that further partitions each write into subdirectories.
    """

    subfolder: Column | None = None

    def create(self, schema: str | StructType) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(
                _TableState(
                    StructType.fromDDL(schema) if isinstance(schema, str) else schema,
                    [],
                )
            )
        return self

    def start_from(self, parquet_path: str) -> Table:
        """Create the table from external Parquet files if it does not exist, without copying or modifying them."""
        if not self.exists():
            part = {
                "folder": files.qualify_path(self.spark, parquet_path),
                "external": True,
            }
            self._commit(
                _TableState(self.spark.read.parquet(parquet_path).schema, [part])
            )
        return self

    def partitioned_by(self, partition_expr: str) -> Table:
        """Partition future writes by a SQL expression, which must never be null. Existing data is not rewritten."""
        state = self._state()
        if state.partition_by is None:
            self._commit(state._replace(partition_by=partition_expr))
        elif state.partition_by != partition_expr:
            raise ValueError(f"{self.path} is partitioned by {state.partition_by}")
        return self

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of the rows in `df`."""
        return sorted(
            value
            for (value,) in df.select(self._state().partition()).distinct().collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits do not affect the returned DataFrame."""
        state = self._state()
        scan_groups = defaultdict(list)
        for part in state.parts:
            if (
                partitions is None
                or "partition" not in part
                or part["partition"] in partitions
            ):
                scan_groups[
                    part.get("external", False), tuple(part.get("replaced", ()))
                ].append(part["folder"])
        dfs = []
        for (is_external, replaced_partitions), paths in (
            scan_groups or {(False, ()): []}
        ).items():
            df = self.spark.read.load(
                paths, "parquet", state.schema, recursiveFileLookup=not is_external
            )
            dfs.append(
                df.filter(~state.partition().isin(*replaced_partitions))
                if replaced_partitions
                else df
            )
        df = union_all(dfs)
        return (
            df if partitions is None else df.filter(state.partition().isin(*partitions))
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append rows, adding any new columns as nullable, and return the rows as written.

        Rows previously appended with the same `batch_id` are replaced, which makes retries idempotent.
        """
        state = self.create(df.schema)._state()
        retained_parts = [
            part
            for part in state.parts
            if batch_id is None or part.get("batch") != batch_id
        ]
        return self._add(df, state, retained_parts, batch_id)

    def replace(self, df: DataFrame, audit: Sequence[str] = ()) -> DataFrame:
        """Replace all rows and return them as written. `audit` columns are written but excluded from the table schema."""
        state = _TableState(
            df.drop(*audit).schema,
            [],
            self._state().partition_by if self.exists() else None,
        )
        parts, written_df = self._write(df, state)
        self._commit(state._replace(parts=parts))
        return written_df

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str]
    ) -> DataFrame:
        """Replace the given partitions with `df` by swapping their directories. No other data is rewritten.

        Replaced rows that predate partitioning are filtered out on read instead, until `compact` rewrites the table.
        """
        state = self._state()
        if state.partition_by is None:
            raise ValueError(f"{self.path} is not partitioned")
        retained_parts = [
            (
                part
                if "partition" in part
                else {
                    **part,
                    "replaced": sorted({*part.get("replaced", ()), *partitions}),
                }
            )
            for part in state.parts
            if part.get("partition") not in partitions
        ]
        return self._add(df, state, retained_parts)

    def truncate(self) -> None:
        """Remove all rows from the table, keeping its schema."""
        self._commit(self._state()._replace(parts=[]))

    def compact(self) -> None:
        """Compact many small appends by rewriting the table into one directory, or one per partition."""
        self.replace(self.read())

    def _state(self) -> _TableState:
        manifest = self.manifest()
        return _TableState(
            StructType.fromJson(manifest["schema"]),
            manifest["parts"],
            manifest.get("partition_by"),
        )

    def _commit(self, state: _TableState) -> None:
        self.commit(
            {**state._asdict(), "schema": state.schema.toNullable().jsonValue()}
        )

    def _add(
        self,
        df: DataFrame,
        state: _TableState,
        retained_parts: list[dict[str, Any]],
        batch_id: int | None = None,
    ) -> DataFrame:
        merged_schema = _merge_schemas(state.schema, df.schema)
        new_parts, written_df = self._write(df, state)
        self._commit(
            state._replace(
                schema=merged_schema,
                parts=[
                    *retained_parts,
                    *({**part, "batch": batch_id} for part in new_parts),
                ],
            )
        )
        return written_df

    def _write(
        self, df: DataFrame, state: _TableState
    ) -> tuple[list[dict[str, Any]], DataFrame]:
        output_dir = self.new_folder()
        subfolder_cols = {} if self.subfolder is None else {"subfolder": self.subfolder}
        if state.partition_by is None:
            df.withColumns(subfolder_cols).write.partitionBy(*subfolder_cols).parquet(
                output_dir
            )
            parts = [{"folder": output_dir}]
        else:
            rebalanced_df = df.withColumns(
                {"partition": state.partition(), **subfolder_cols}
            ).hint("rebalance", "partition")
            rebalanced_df.write.partitionBy("partition", *subfolder_cols).parquet(
                output_dir
            )
            partition_dirs = files.list_names(self.spark, output_dir)
            parts = [
                {
                    "folder": f"{output_dir}/{name}",
                    "partition": unquote(name.partition("=")[2]),
                }
                for name in partition_dirs
            ]
        return parts, self.spark.read.schema(df.schema).parquet(
            output_dir, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class Warehouse:
    """A root directory of tables and other outputs, created on first write."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Warehouse:
        """Return a new, empty warehouse under the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, prefix))

    def start_from(self, data_dir: str, *table_names: str) -> Warehouse:
        """Initialize each named table that does not exist yet from the input table of the same name, if any."""
        for name in table_names:
            if files.exists(self.spark, get_table_path(data_dir, name)):
                self.table(name).start_from(get_table_path(data_dir, name))
        return self

    def table(self, name: str, subfolder: Column | None = None) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.root}/tables/{name}", subfolder)

    def output(self, name: str) -> Output:
        """Return the versioned output location for an export, model or report."""
        return Output(self.spark, f"{self.root}/{name}")

    def register_tables(self) -> list[str]:
        """Register every table as a temporary view and return the table names."""
        table_names = [
            name
            for name in files.list_names(self.spark, f"{self.root}/tables")
            if self.table(name).exists()
        ]
        for name in table_names:
            self.table(name).read().createOrReplaceTempView(f"`{name}`")
        return table_names
