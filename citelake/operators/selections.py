"""Dashboard filters on domain, topic, years and institutions.

Filters apply to individual authorship rows, before works are deduplicated. An institution filter therefore
drops co-authors from other institutions and can change which copy of a work comes first.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    explode,
    lit,
    nullif,
    struct,
    when,
)

from citelake.scaling.joins import join_lookup
from citelake.schemas import SELECTIONS_SCHEMA
from citelake.sources.inputs import create_parameter_table

# Sentinel value that disables a domain or topic filter.
ALL = "All"

# The field that is displayed as a separate domain, and that domain's name.
HUMANITIES_FIELD = "Arts and Humanities"
HUMANITIES_DOMAIN = "Humanities"

# Maximum number of selections to inline as filter expressions; larger sets are joined as a table.
MAX_INLINED_SELECTIONS = 64


def to_serving_view(flat: DataFrame) -> DataFrame:
    """The rows as the dashboard shows them, with arts and humanities as a domain. Stored tables never have it."""
    if not {"field", "domain"} <= set(flat.columns):
        return flat
    domain = when(col("field") == HUMANITIES_FIELD, HUMANITIES_DOMAIN).otherwise(
        col("domain")
    )
    return flat.withColumn("domain", domain)


def active_filter_value(column_name: str) -> Column:
    """Return the domain or topic of a selection row, or null if that filter is disabled."""
    return nullif(col(column_name), lit(ALL))


@dataclass(frozen=True)
class Selection:
    """A set of dashboard filter values. None, `All` or an empty list disables a filter; year bounds are inclusive."""

    selection_id: int = 1
    domain: str | None = None
    topic: str | None = None
    year_from: int | None = None
    year_to: int | None = None
    institutions: Sequence[str | None] | None = None

    def predicate(self) -> Column:
        """Build the flat-row predicate. It uses only stored columns, so it can be fully pushed down to Parquet."""
        predicates = []
        if self.domain not in (None, ALL):
            matches_domain = col("domain") == self.domain
            is_humanities = col("field").eqNullSafe(HUMANITIES_FIELD)
            predicates.append(
                matches_domain | is_humanities
                if self.domain == HUMANITIES_DOMAIN
                else matches_domain & ~is_humanities
            )
        if self.topic not in (None, ALL):
            predicates.append(col("topic") == self.topic)
        if self.year_from is not None:
            predicates.append(col("publication_year") >= self.year_from)
        if self.year_to is not None:
            predicates.append(col("publication_year") <= self.year_to)
        if self.institutions:
            predicates.append(
                col("institution").isin(
                    [name for name in self.institutions if name is not None]
                )
            )
        return reduce(operator.and_, predicates, lit(True))


def create_selection_table(spark: SparkSession, *selections: Selection) -> DataFrame:
    """Create a DataFrame from `selections` with the schema used for saved selections."""
    return create_parameter_table(spark, map(asdict, selections), SELECTIONS_SCHEMA)


def _select_by_predicates(
    flat: DataFrame, selections: Sequence[Selection]
) -> DataFrame:
    predicates = [selection.predicate() for selection in selections]
    ids = [
        when(predicate, lit(selection.selection_id).cast("long"))
        for selection, predicate in zip(selections, predicates)
    ]
    filtered = flat.filter(reduce(operator.or_, predicates))
    tagged = filtered.select(explode(array(*ids)).alias("selection_id"), "*")
    return to_serving_view(tagged.filter(col("selection_id").isNotNull()))


def _select_by_join(flat: DataFrame, selections: DataFrame) -> DataFrame:
    def make_join_key(domain: Column, topic: Column) -> Column:
        return struct(domain.alias("domain"), topic.alias("topic"))

    wildcard = lit(None).cast("string")
    join_keys = [
        make_join_key(domain, topic)
        for domain in (col("domain"), wildcard)
        for topic in (col("topic"), wildcard)
    ]
    keyed_rows = to_serving_view(flat).withColumn(
        "scope", explode(array_distinct(array(*join_keys)))
    )
    keyed_selections = selections.withColumn(
        "scope",
        make_join_key(active_filter_value("domain"), active_filter_value("topic")),
    ).drop("domain", "topic")

    year = col("publication_year")
    in_year_range = year.between(coalesce("year_from", year), coalesce("year_to", year))
    matches_institution = when(
        array_size("institutions") > 0,
        array_contains("institutions", col("institution")),
    )
    matches = join_lookup(keyed_rows, keyed_selections, ["scope"]).filter(
        in_year_range & matches_institution.otherwise(True)
    )
    return matches.select("selection_id", *flat.columns)


def apply_selections(flat: DataFrame, selections: DataFrame) -> DataFrame:
    """Return one serving-view row per selection and matching flat row, with `selection_id` first, in a single scan.

    Small sets of selections are inlined as predicates and pushed down to the scan. Larger sets use an equi-join
    on domain and topic, with each row exploded into every combination of its own values and a wildcard.
    """
    selection_rows = selections.take(MAX_INLINED_SELECTIONS + 1)
    if 0 < len(selection_rows) <= MAX_INLINED_SELECTIONS:
        return _select_by_predicates(
            flat, [Selection(**row.asDict()) for row in selection_rows]
        )
    return _select_by_join(flat, selections)
