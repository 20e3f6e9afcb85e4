"""Shared utilities for the prediction jobs: the train/holdout split and the result type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import dayofmonth

_HOLDOUT_DAY_STEP = 5


def is_held_out() -> Column:
    """Return whether a work is in the holdout set. Splitting on the publication day keeps it deterministic."""
    return dayofmonth("publication_date") % _HOLDOUT_DAY_STEP == 0


@dataclass(frozen=True)
class Predictions:
    """A model's predictions and its `score` on the holdout set, or None if that set is empty."""

    rows: DataFrame
    score: float | None
