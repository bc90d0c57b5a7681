"""Min/max key statistics for each partition of a table and each load of its source.

These enable data skipping: updates prune partitions they cannot affect, and corrections skip loads that cannot contain
their keys. Each set of bounds is a small Parquet table stored next to the data, in one of two alternating directories.
A metadata file records the active directory and the version it describes, so potentially stale bounds are recomputed.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.text import quote_name
from lakeloom.lake import storage
from lakeloom.lake.tables import Table
from lakeloom.operators.joins import range_semi_join
from lakeloom.session import create_empty_df


@dataclass(frozen=True)
class _KeyBounds:
    """Named min/max ranges over the ``keys`` of ``table``, compared as a tuple. Keys containing a null are excluded."""

    table: Table
    keys: Sequence[str]

    _SUBFOLDER: ClassVar[str]

    @property
    def _folder(self) -> str:
        return f"{self.table.folder}/{self._SUBFOLDER}"

    def _note(self) -> dict:
        return json.loads(storage.read_text(f"{self._folder}/current.json") or "{}")

    def _write_note(self, metadata: dict) -> None:
        storage.write_text(f"{self._folder}/current.json", json.dumps(metadata))

    def _key_type(self) -> str:
        stored_types = self.table.state().stored
        return f"struct<{', '.join(f'{quote_name(name)} {stored_types[name]}' for name in self.keys)}>"

    def _schema(self) -> str:
        key_type = self._key_type()
        return f"partition string, low {key_type}, high {key_type}"

    def _key(self) -> Column:
        return F.struct(*map(quote_name, self.keys)).try_cast(self._key_type())

    def _keyed(self, df: DataFrame) -> DataFrame:
        return df.filter(
            " AND ".join(f"{quote_name(name)} IS NOT NULL" for name in self.keys)
        )

    def _ranges(self, df: DataFrame, partition_expr: str) -> DataFrame:
        by_partition = self._keyed(df).groupBy(
            F.expr(partition_expr).alias("partition")
        )
        return by_partition.agg(
            F.min(self._key()).alias("low"), F.max(self._key()).alias("high")
        )

    def _holding(self, bounds: DataFrame, df: DataFrame) -> list[str]:
        return [
            name
            for (name,) in range_semi_join(
                bounds, self._keyed(df).select(self._key())
            ).collect()
        ]

    def _stored(self) -> DataFrame:
        return self.table.spark.read.schema(self._schema()).parquet(
            f"{self._folder}/{self._note()['slot']}"
        )

    def _store(self, bounds: DataFrame, version: object) -> None:
        slot = "b" if self._note().get("slot") == "a" else "a"
        bounds.coalesce(1).write.parquet(f"{self._folder}/{slot}", mode="overwrite")
        self._write_note({"slot": slot, "version": version})


class KeyBounds(_KeyBounds):
    """Per-partition key bounds.

    Stale bounds are recomputed, for example after a failure between the table write and the bounds write. They are only
    maintained for tables with multiple partitions: scanning one partition's keys is cheaper than the join to prune it.
    """

    _SUBFOLDER = "_bounds"

    def partitions_for(self, df: DataFrame) -> list[str]:
        """Return the partitions that may contain a key from ``df``. All others can safely be skipped."""
        return (
            self._holding(self.read(), df)
            if self._are_kept()
            else list(self.table.state().slots)
        )

    def read(self) -> DataFrame:
        """Return the ``partition`` name, ``low`` and ``high`` of each partition that has a non-null key."""
        if self._note().get("version") != self._version():
            self._store(self._measure(None), self._version())
        return self._stored()

    def rebuild(self) -> None:
        """Recompute all bounds if the table has multiple partitions."""
        if self._are_kept():
            self._store(self._measure(None), self._version())

    @contextmanager
    def following(self, partitions: Collection[str]) -> Iterator[None]:
        """Update the bounds after the wrapped block replaces ``partitions``, recomputing only those partitions."""
        if not self._are_kept():
            yield
            self.rebuild()
            return
        unchanged_bounds = self.read().filter(
            ~F.col("partition").isin(list(self.table.state().slots_of(partitions)))
        )
        yield
        self._store(unchanged_bounds.union(self._measure(partitions)), self._version())

    def _are_kept(self) -> bool:
        return len(self.table.state().slots) > 1

    def _version(self) -> list[str | None]:
        return [self.table.state().written_at, *self.keys]

    def _measure(self, partitions: Collection[str] | None) -> DataFrame:
        return self._ranges(
            self.table.read(partitions, undeclared=True),
            self.table.state().partition_name,
        )


class LoadBounds(_KeyBounds):
    """Per-load key bounds, including keys superseded by later loads.

    Bounds are computed lazily when a correction first needs them, so tables with no retractions incur no overhead.
    """

    _SUBFOLDER = "_load_bounds"

    def loads_for(self, df: DataFrame) -> list[str]:
        """Return the loads whose previously computed bounds contain any key from ``df``."""
        return self._holding(self.read(), df)

    def read(self) -> DataFrame:
        """Return the ID (as ``partition``), ``low`` and ``high`` of each indexed load that has a non-null key."""
        if (metadata := self._note()).get("version") != self._key_type():
            return create_empty_df(self.table.spark, self._schema())
        return self._stored().filter(
            ~F.col("partition").isin(metadata.get("forgotten", []))
        )

    def measured(self) -> list[str]:
        return [load_id for (load_id,) in self.read().select("partition").collect()]

    def add(self, df: DataFrame) -> None:
        """Add bounds for more loads. ``df`` must hold all their rows, with the table's key columns and ``load_id``."""
        self._store(
            self.read().union(self._ranges(df, "string(load_id)")), self._key_type()
        )

    def forget(self, load_ids: Collection[str]) -> None:
        """Invalidate the bounds of these loads, since their rows may have changed."""
        if metadata := self._note():
            self._write_note(
                metadata
                | {"forgotten": sorted({*metadata.get("forgotten", []), *load_ids})}
            )
