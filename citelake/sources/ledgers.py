"""Incrementally loaded tables that support key lookups without a full scan."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from citelake.functions.columns import content_hash
from citelake.scaling.joins import join_lookup
from citelake.schemas import conform_to_schema
from citelake.sources.scratch import stage
from citelake.sources.tables import VersionedTable

SLOT_COLUMN = "slot"

_SLOTS = 1 << 16

# Above this many slots, predicate pushdown skips too few Parquet pages to be worthwhile.
_MAX_PRUNED_SLOTS = _SLOTS // 8


@dataclass(frozen=True)
class Ledger(VersionedTable):
    """A table whose layers are sorted by `slot`, a hash bucket of `keys`, to enable data skipping on key lookups."""

    keys: tuple[str, ...] = ()

    def _slot(self) -> Column:
        return pmod(xxhash64(*self.keys), lit(_SLOTS)).cast("int")

    def _arranged(self, df: DataFrame) -> DataFrame:
        with_slot_df = conform_to_schema(
            df.withColumn(SLOT_COLUMN, self._slot()), self.schema
        )
        return with_slot_df.repartitionByRange(
            SLOT_COLUMN, content_hash(with_slot_df)
        ).sortWithinPartitions(SLOT_COLUMN)

    def rows_of(self, load_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys occur in `load_df`. Only matching rows are shuffled and combined."""
        lookup_keys = stage(
            load_df.select(*self.keys).distinct(), slots=collect_set(self._slot())
        )
        layers = self.layers()
        slots = lookup_keys.metrics["slots"]
        stored_df = self.scan(layers if slots else ())
        if 0 < len(slots) <= _MAX_PRUNED_SLOTS:
            stored_df = stored_df.filter(
                f"{SLOT_COLUMN} IN ({', '.join(map(str, slots))})"
            )
        matched_df = join_lookup(stored_df, lookup_keys, self.keys, "semi")
        return (
            self.combine(matched_df) if self.combine and len(layers) > 1 else matched_df
        ).drop(SLOT_COLUMN)
