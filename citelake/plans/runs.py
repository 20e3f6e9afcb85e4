"""Run identifiers, used to name batches and label writes."""

from __future__ import annotations

import secrets
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from citelake.schemas import TIMESTAMP

_TIME_FORMAT = "%Y%m%d_%H%M%S"


@dataclass(frozen=True)
class Run:
    """A pipeline run. `Run()` creates one that starts now. To resume a run, pass its `id` to `Run.from_id`."""

    started_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    token: int = field(default_factory=lambda: secrets.randbits(32))

    @classmethod
    def from_id(cls, run_id: str) -> Run:
        """Parse a run id such as `20260701_020000_00c0ffee`."""
        timestamp, _, token = run_id.rpartition("_")
        return cls(datetime.strptime(timestamp, _TIME_FORMAT), int(token, 16))

    @property
    def id(self) -> str:
        return f"{self.started_at:{_TIME_FORMAT}}_{self.token:08x}"

    def start_time(self) -> Column:
        """Return the start time as a time-zone-independent timestamp literal, truncated to seconds."""
        return lit(f"{self.started_at:%Y-%m-%d %H:%M:%S}").cast(TIMESTAMP)

    def serial(self, number: Column) -> Column:
        """Return a batch serial number whose low 32 bits vary with both `number` and the run token."""
        high_bits = shiftrightunsigned(number, 32)
        return number.bitwiseXOR(xxhash64(high_bits, lit(self.token).cast("long")))
