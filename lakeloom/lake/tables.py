"""Parquet tables with atomic updates.

Plain Parquet has no DELETE or MERGE, and a directory cannot be overwritten while it is being read. Each partition
therefore has two directories, called slots. An update writes to the inactive slots of the affected partitions, then
commits by updating a small metadata file that marks them active. The catalog exposes the table as a view over the
active slots, switched with a single statement. An interrupted write leaves either the old rows or the new rows.
Assumes a single writer per table.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.context import utc_now
from lakeloom.errors import SettingsError
from lakeloom.functions.text import quote_name, sql_text
from lakeloom.lake import storage
from lakeloom.operators.shaping import union_feeds
from lakeloom.session import create_empty_df
from lakeloom.sinks.layers import overwrite_partitions

# Spark's partition name for null values. Unpartitioned tables use UNPARTITIONED as their only partition name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
UNPARTITIONED = ""


def _columns_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_name(name)} {data_type}" for name, data_type in column_types.items()
    )


def _in_predicate_sql(expr: str, values: Iterable[str]) -> str:
    literals = ", ".join(map(sql_text, values))
    return f"{expr} IN ({literals})" if literals else "false"


@dataclass(frozen=True)
class TableState:
    """The contents of a table's metadata file.

    ``stored`` is the physical schema and ``declared`` is the schema exposed to readers. Rows for which the ``hidden``
    predicate is true are filtered out. A partition's name is its values joined by slashes. ``slots`` maps each
    partition to its active slot, and ``last_load`` identifies the latest load applied to the table.
    """

    stored: dict[str, str]
    declared: dict[str, str]
    partition_by: list[str]
    slots: dict[str, str] = field(default_factory=dict)
    last_load: str | None = None
    written_at: str | None = None
    in_catalog: bool = False
    hidden: str = "false"

    @property
    def partition_name(self) -> str:
        """SQL expression for a row's partition name."""
        values = [
            f"coalesce(CAST({quote_name(name)} AS string), '{NULL_PARTITION}')"
            for name in self.partition_by
        ]
        return " || '/' || ".join(values) or sql_text(UNPARTITIONED)

    @property
    def is_live(self) -> str:
        """SQL predicate for the active slots, using simple conditions so the catalog can prune partitions."""

        def build_in_predicate(column: str, values: Collection[str]) -> str:
            dtype = self.stored.get(column, "string")
            literals = ", ".join(
                f"CAST({sql_text(value)} AS {dtype})"
                for value in values
                if value != NULL_PARTITION
            )
            null_clause = (
                f" OR {quote_name(column)} IS NULL" if NULL_PARTITION in values else ""
            )
            return f"({quote_name(column)} IN ({literals or 'NULL'}){null_clause})"

        columns = ["_slot", *self.partition_by]
        groups = defaultdict(list)
        for name, slot in self.slots.items():
            *prefix, leaf = slot, *filter(None, name.split("/"))
            groups[tuple(prefix)].append(leaf)
        clauses = (
            " AND ".join(map(build_in_predicate, columns, [*zip(prefix), leaves]))
            for prefix, leaves in groups.items()
        )
        return " OR ".join(clauses) or "false"

    def slots_of(self, partitions: Collection[str] | None) -> dict[str, str]:
        """Return the active slots of ``partitions`` (all if None). A top-level value matches all its subpartitions."""
        requested = set(self.slots if partitions is None else partitions)
        return {
            name: slot
            for name, slot in self.slots.items()
            if requested & {name, name.split("/")[0]}
        }


@dataclass(frozen=True)
class Table:
    """A table stored under ``folder`` and, if ``listed``, registered in the catalog as ``database.table``."""

    spark: SparkSession
    database: str
    table: str
    folder: str
    listed: bool = True

    @property
    def name(self) -> str:
        return f"{self.database}.{self.table}"

    def exists(self) -> bool:
        return storage.exists(self._pointer)

    def state(self) -> TableState:
        if (state_json := storage.read_text(self._pointer)) is None:
            raise SettingsError(f"The table {self.name} has not been created")
        return TableState(**json.loads(state_json))

    def columns(self) -> list[str]:
        return list(self.state().declared)

    def definition(self) -> str:
        """Return the CREATE TABLE statement for the declared schema."""
        return (
            f"CREATE TABLE {self._sql_name()} ({_columns_ddl(self.state().declared)})"
        )

    def read(
        self, partitions: Collection[str] | None = None, undeclared: bool = False
    ) -> DataFrame:
        """Read ``partitions`` (all if None). Set ``undeclared`` to include hidden rows and undeclared columns."""
        state = self.state()
        paths = [
            self._location(state, name, slot)
            for name, slot in state.slots_of(partitions).items()
        ]
        reader = self.spark.read.schema(_columns_ddl(state.stored)).option(
            "basePath", self.folder
        )
        rows = (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self.spark, _columns_ddl(state.stored))
        )
        if undeclared:
            return rows.selectExpr(*map(quote_name, state.stored))
        return rows.filter(f"({state.hidden}) IS NOT TRUE").selectExpr(
            *map(quote_name, state.declared)
        )

    def partitions_of(self, *dfs: DataFrame) -> list[str]:
        """Return the distinct partition names of the rows in the given DataFrames."""
        state = self.state()
        if not state.partition_by:
            return [UNPARTITIONED]
        names_df = union_feeds(
            df.selectExpr(f"{state.partition_name} AS name") for df in dfs
        )
        return [name for (name,) in names_df.distinct().collect()]

    def create(
        self,
        rows: DataFrame,
        *partition_by: str,
        declared: dict[str, str] | None = None,
        last_load: str | None = None,
        hidden: str = "false",
    ) -> None:
        """Create or replace the table using the schema and data of ``rows``.

        Partition columns should hold integers or dates, with at most thousands of distinct values. ``declared`` may
        omit columns or narrow their types.
        """
        stored = dict(rows.dtypes)
        state = TableState(
            stored,
            declared or stored,
            list(partition_by),
            last_load=last_load,
            hidden=hidden,
        )
        self._write(rows, state, None)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        last_load: str | None = None,
    ) -> None:
        """Overwrite ``partitions`` (the whole table if None) with ``rows``, matching columns by name.

        ``rows`` may be derived from the table itself.
        """
        state = self.state()
        casts = (
            f"CAST({quote_name(name)} AS {dtype}) AS {quote_name(name)}"
            for name, dtype in state.stored.items()
        )
        last_load = max(filter(None, [state.last_load, last_load]), default=None)
        self._write(
            rows.selectExpr(*casts), replace(state, last_load=last_load), partitions
        )

    def redeclare(self, declared: dict[str, str]) -> None:
        """Widen string columns or add columns without rewriting data files. New columns are null in existing rows."""
        state = self.state()
        new_types = {
            name: re.sub(r"^varchar.*", "string", dtype)
            for name, dtype in declared.items()
        }
        self._save(
            replace(
                state,
                stored=state.stored | new_types | state.stored,
                declared=declared,
                in_catalog=False,
            )
        )
        self.register()

    def register(self) -> None:
        """Recreate the table's catalog entries. The backing table is external, so dropping it preserves the files."""
        state = self.state()
        backing_table = self._sql_name("__folders")
        db_location = sql_text(self.folder.rsplit("/", 1)[0])
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(self.database)} LOCATION {db_location}"
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {backing_table}")
        self.spark.sql(
            f"CREATE TABLE {backing_table} ({_columns_ddl(state.stored | state.declared)}, _slot string) USING parquet "
            f"PARTITIONED BY ({', '.join(map(quote_name, ['_slot', *state.partition_by]))}) "
            f"LOCATION {sql_text(self.folder)}"
        )
        self._point_catalog(state, state.slots)

    def _sql_name(self, suffix: str = "") -> str:
        return f"{quote_name(self.database)}.{quote_name(self.table + suffix)}"

    @property
    def _pointer(self) -> str:
        return f"{self.folder}/_table.json"

    def _save(self, state: TableState) -> None:
        storage.write_text(self._pointer, json.dumps(asdict(state)))

    def _is_in_catalog(self, suffix: str, table_type: str) -> bool:
        if not self.spark.catalog.tableExists(self._sql_name(suffix)):
            return False
        if (
            not self.exists()
            or self.spark.catalog.getTable(self._sql_name(suffix)).tableType
            != table_type
        ):
            raise SettingsError(
                f"{self.name}{suffix} already names a table that does not belong to this lake"
            )
        return True

    def _location(self, state: TableState, partition: str, slot: str) -> str:
        partition_spec = zip(
            ["_slot", *state.partition_by], [slot, *filter(None, partition.split("/"))]
        )
        return "/".join(
            [self.folder, *(f"{column}={value}" for column, value in partition_spec)]
        )

    def _write(
        self, rows: DataFrame, state: TableState, partitions: Collection[str] | None
    ) -> None:
        table_types = {"": "VIEW", "__folders": "EXTERNAL"}
        is_registered = self.listed and all(
            [self._is_in_catalog(*entry) for entry in table_types.items()]
        )
        prev_state = self.state() if self.exists() else state
        if prev_state.partition_by != state.partition_by:
            raise SettingsError(
                f"{self.name} is partitioned by {prev_state.partition_by}, which cannot be changed"
            )
        if self.listed and prev_state.slots and not prev_state.in_catalog:
            # After an interrupted write, the view may still reference the slots that are about to be overwritten.
            self.register()
        replaced_slots = prev_state.slots_of(partitions)
        written_slots = self._write_idle_slots(rows, prev_state, partitions)
        unchanged_slots = {
            name: slot
            for name, slot in prev_state.slots.items()
            if name not in replaced_slots
        }
        state = replace(
            state,
            slots=unchanged_slots | written_slots,
            written_at=utc_now().isoformat(),
            in_catalog=False,
        )
        self._save(state)
        if (
            is_registered
            and prev_state.in_catalog
            and prev_state.declared == state.declared
        ):
            self._point_catalog(state, written_slots)
        elif self.listed:
            self.register()

    def _write_idle_slots(
        self, rows: DataFrame, state: TableState, partitions: Collection[str] | None
    ) -> dict[str, str]:
        """Write each row to its partition's inactive slot and return the written slots by partition name."""

        def list_files() -> set[str]:
            names = [UNPARTITIONED] if partitions is None else partitions
            slot_dirs = (
                self._location(state, name, slot) for name in names for slot in "ab"
            )
            return {
                path for slot_dir in slot_dirs for path in storage.files_below(slot_dir)
            }

        name_sql = f"({state.partition_name})"
        slot_a_partitions = (
            partition
            for partition, slot in state.slots_of(partitions).items()
            if slot == "a"
        )
        slot_sql = f"IF({_in_predicate_sql(name_sql, slot_a_partitions)}, 'b', 'a')"
        if partitions is not None:
            is_target = (
                f"{_in_predicate_sql(name_sql, partitions)} OR "
                + _in_predicate_sql(f"substring_index({name_sql}, '/', 1)", partitions)
            )
            slot_sql = f"IF({is_target}, {slot_sql}, raise_error('Rows for a partition that was not to be replaced: ' || {name_sql}))"
        existing_files = list_files()
        overwrite_partitions(
            rows.withColumn("_slot", F.expr(slot_sql)),
            self.folder,
            "_slot",
            *state.partition_by,
        )
        written_slots = {}
        for path in list_files() - existing_files:
            slot, *values = (
                part.rpartition("=")[2]
                for part in path.split("/")[-2 - len(state.partition_by) : -1]
            )
            if not all(re.fullmatch(r"[\w.-]+", value) for value in values):
                raise SettingsError(
                    f"{self.name} needs plain partition values, unlike those of {path}"
                )
            written_slots["/".join(values)] = slot
        return written_slots

    def _point_catalog(
        self, state: TableState, written_slots: Mapping[str, str]
    ) -> None:
        """Register ``written_slots`` as catalog partitions, then point the view at the active slots."""

        def format_partition_spec(name: str, slot: str) -> str:
            values = (
                "NULL" if value == NULL_PARTITION else sql_text(value)
                for value in [slot, *name.split("/")]
            )
            pairs = (
                f"{quote_name(col)} = {value}"
                for col, value in zip(["_slot", *state.partition_by], values)
            )
            return f"PARTITION ({', '.join(pairs)})"

        view = self._sql_name()
        backing_table = self._sql_name("__folders")
        if written_slots:
            self.spark.sql(
                f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(starmap(format_partition_spec, written_slots.items()))}"
            )
        predicate = f"({state.is_live}) AND ({state.hidden}) IS NOT TRUE"
        command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
        columns = ", ".join(map(quote_name, state.declared))
        self.spark.sql(
            f"{command} VIEW {view} AS SELECT {columns} FROM {backing_table} WHERE {predicate}"
        )
        self._save(replace(state, in_catalog=True))
