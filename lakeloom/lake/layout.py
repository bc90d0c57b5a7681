"""Directory layout of a data lake."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from lakeloom.context import RunContext, check_load_id
from lakeloom.errors import SettingsError
from lakeloom.lake import storage
from lakeloom.lake.ledgers import LEDGER_SCHEMAS, Ledger
from lakeloom.lake.tables import Table
from lakeloom.session import is_local_mode, new_scratch_path
from lakeloom.settings import Entity, OutboundJob


@dataclass(frozen=True)
class Lake:
    """A run-scoped handle to the data lake at ``root``, which must be a full URI on a cluster.

    ``catalog_prefix`` is prepended to every database name so that multiple lakes can share one catalog.
    """

    spark: SparkSession
    root: str
    run: RunContext = field(default_factory=RunContext)
    catalog_prefix: str = ""

    def __post_init__(self) -> None:
        if not (
            storage.is_uri(self.root)
            or (os.path.isabs(self.root) and is_local_mode(self.spark))
        ):
            raise SettingsError(
                f"A lake's root is a full URI, or on one machine an absolute path, not {self.root}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, run: RunContext | None = None) -> Lake:
        """Create an empty lake in the shared checkpoint directory."""
        return cls(
            spark,
            new_scratch_path(spark, "lake"),
            run or RunContext(),
            f"lake{uuid.uuid4().hex[:8]}_",
        )

    def path(self, *parts: str) -> str:
        return "/".join((self.root.rstrip("/"), *parts))

    def landing(self, entity: Entity, load_id: str) -> str:
        """Return the landing path for one load of an entity, stored as received."""
        return self.path("landing", entity.domain, check_load_id(load_id), entity.name)

    def landed_records(self, domain: str, entity_name: str | None = None) -> str:
        """Return the path for multi-load extracts, partitioned by entity and load, optionally scoped to one entity."""
        return self.path(
            "landing",
            domain,
            "records",
            *([f"entity={entity_name}"] if entity_name else []),
        )

    def raw(self, entity: Entity) -> str:
        """Return the path for string-typed rows with standardized column names, partitioned by load."""
        return self.path("raw", entity.domain, entity.name)

    def enriched(self, entity: Entity) -> str:
        """Return the path for valid raw rows with system columns added, partitioned by load."""
        return self.path("enriched", entity.domain, entity.name)

    def quarantine(self, entity: Entity) -> str:
        """Return the path for rows that failed validation, partitioned by load."""
        return self.path("quarantine", entity.domain, entity.name)

    def staging(self, job: OutboundJob, load_id: str) -> str:
        """Return the staging path for the files exported by one run of an outbound job."""
        return self.path("staging", job.domain, job.name, check_load_id(load_id))

    def ledger(self, name: str) -> Ledger:
        return Ledger(self.spark, self.path("ledgers", name), LEDGER_SCHEMAS[name])

    def table(self, schema: str, name: str) -> Table:
        return Table(
            self.spark,
            self.catalog_prefix + schema,
            name,
            self.path("tables", schema, name),
        )
