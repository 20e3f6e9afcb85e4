"""The layout of a lake: a landing zone and a set of tables under one root folder."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from citelake.schemas import (
    FLAT_SCHEMA,
    INT,
    QUARANTINE_SCHEMA,
    concat_schemas,
    struct_schema,
)
from citelake.sources.landing import LandingZone
from citelake.sources.ledgers import SLOT_COLUMN, Ledger
from citelake.sources.scratch import create_scratch_folder
from citelake.sources.tables import AppendTable, CombineFn, VersionedTable


@dataclass(frozen=True)
class Lake:
    """The lake at `root`, a path or URI that every executor can reach."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared checkpoint folder."""
        return cls(spark, create_scratch_folder(spark, "lake").path)

    def path(self, *segments: str) -> str:
        """Return a path under the lake root."""
        return posixpath.join(self.root, *segments)

    def table(
        self,
        name: str,
        schema: StructType,
        *partition_by: str,
        combine: CombineFn | None = None,
    ) -> VersionedTable:
        """Return a table that supports full overwrites and incremental layers."""
        return VersionedTable(
            self.spark, self.path(name), schema, partition_by, combine
        )

    def ledger(
        self,
        name: str,
        schema: StructType,
        *keys: str,
        combine: CombineFn | None = None,
    ) -> Ledger:
        """Return a table optimized for lookups by `keys` during incremental loads."""
        return Ledger(
            self.spark,
            self.path(name),
            concat_schemas(schema, struct_schema(**{SLOT_COLUMN: INT})),
            (),
            combine,
            keys,
        )

    def append_table(self, name: str, schema: StructType) -> AppendTable:
        """Return an append-only table."""
        return AppendTable(self.spark, self.path(name), schema)

    @property
    def landing(self) -> LandingZone:
        """The landing zone for raw works."""
        return LandingZone(self.spark, self.path("landing"))

    @property
    def quarantine(self) -> VersionedTable:
        """The table of rejected landing files and their rejection reasons."""
        return self.table("quarantine", QUARANTINE_SCHEMA)

    @property
    def flat(self) -> VersionedTable:
        """The flat table, with one row per authorship of every landed work record."""
        return self.table("works_flat", FLAT_SCHEMA)

    @property
    def master(self) -> VersionedTable:
        """The dashboard's copy of the flat table, partitioned by year to allow partition pruning."""
        return self.table("all_works", FLAT_SCHEMA, "publication_year")
