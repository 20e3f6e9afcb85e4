"""Column expression helpers for loops and structs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, lit, struct, when

_LOOP_WIDTH = 8


def repeat_until(
    initial_state: Column,
    is_done: Callable[[Column], Column],
    step: Callable[[Column], Column],
    num_steps: int,
) -> Column:
    """Apply `step` repeatedly from `initial_state` until `is_done`, allowing at least `num_steps` iterations.

    `aggregate` cannot exit early. Nesting short loops skips the remaining iterations in whole groups, so
    their overhead is logarithmic in `num_steps`.
    """

    def advance(state: Column) -> Column:
        return (
            step(state)
            if num_steps <= _LOOP_WIDTH
            else repeat_until(state, is_done, step, -(-num_steps // _LOOP_WIDTH))
        )

    iterations = array_repeat(lit(0), min(num_steps, _LOOP_WIDTH))
    return aggregate(
        iterations,
        initial_state,
        lambda state, _: when(is_done(state), state).otherwise(advance(state)),
    )


def make_struct(**fields: Column) -> Column:
    """Build a struct column from the given field names and values."""
    return struct(*(value.alias(name) for name, value in fields.items()))
