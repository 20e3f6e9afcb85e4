"""Document fingerprints for set reconciliation: invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each paragraph digest is inserted into one cell in each of a sketch's three rows. Subtracting the sketches of two
versions cancels their shared digests. The difference is decoded by *peeling*: a pure cell contains exactly one
digest, and removing that digest from its other cells can make them pure too. If peeling stalls, both sketches are
rebuilt at four times the width. See Eppstein, Goodrich, Uyeda and Varghese, "What's the Difference?" (2011).

All operations are row-level built-in expressions, so there is no shuffle or key skew. Sketches store only non-empty
cells and are merged by sorting, so `n` paragraphs cost `O(n log n)` for each width tried.

A paragraph is a line with surrounding spaces trimmed. Blank lines, paragraph order and duplicate paragraphs are
ignored. Null text is treated as empty and has no paragraphs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    pmod,
    raise_error,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from citelake.functions.columns import let
from citelake.llm.columns import make_struct, repeat_until

SKETCH_DEPTH = 3
DEFAULT_SKETCH_WIDTH = 16

_GROWTH_FACTOR = 4
_PEELS_PER_WIDTH = 64
_MAX_WIDTH_BITS = 60

_CELLS_SCHEMA = "array<struct<place: bigint, count: int, digests: bigint, checks: int>>"


def _split_paragraphs(text: Column) -> Column:
    lines = split(replace(coalesce(text, lit("")), lit("\r"), lit("\n")), "\n")
    return array_remove(transform(lines, lambda line: trim(line)), "")


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs."""
    return array_distinct(
        transform(_split_paragraphs(text), lambda paragraph: xxhash64(paragraph))
    )


def _build_cell_entries(digests: Column, sign: int, width: Column) -> Column:
    """Build one cell entry per digest and sketch row."""

    def build_entry(digest: Column, row: int) -> Column:
        cell_index = pmod(xxhash64(digest, lit(row)), width) * SKETCH_DEPTH + row
        return make_struct(
            place=cell_index, count=lit(sign), digests=digest, checks=F.hash(digest)
        )

    return flatten(
        transform(
            digests,
            lambda digest: array(
                *(build_entry(digest, row) for row in range(SKETCH_DEPTH))
            ),
        )
    )


def _add_to_cell(cell: Column, entry: Column) -> Column:
    return make_struct(
        place=cell["place"],
        count=cell["count"] + entry["count"],
        digests=cell["digests"].bitwiseXOR(entry["digests"]),
        checks=cell["checks"].bitwiseXOR(entry["checks"]),
    )


def _aggregate_cells(entries: Column) -> Column:
    """Aggregate entries by cell index (`place`) and return the non-empty cells in index order."""

    def merge_entries(sorted_entries: Column) -> Column:
        def mark_run_start(entry: Column, index: Column) -> Column:
            return when(
                ~entry["place"].eqNullSafe(get(sorted_entries, index - 1)["place"]),
                index,
            ).otherwise(-1)

        def merge_runs(run_starts: Column) -> Column:
            def merge_run(start: Column, run_index: Column) -> Column:
                tail_length = (
                    coalesce(get(run_starts, run_index + 1), size(sorted_entries))
                    - start
                    - 1
                )
                merged = aggregate(
                    F.slice(sorted_entries, start + 2, tail_length),
                    get(sorted_entries, start),
                    _add_to_cell,
                )
                return when(tail_length == 0, get(sorted_entries, start)).otherwise(
                    merged
                )

            return transform(run_starts, merge_run)

        return let(
            array_remove(transform(sorted_entries, mark_run_start), -1), merge_runs
        )

    return F.filter(
        let(sort_array(entries), merge_entries),
        lambda cell: (cell["digests"] != 0) | (cell["count"] != 0),
    )


def build_sketch(digests: Column, width: Column | int = DEFAULT_SKETCH_WIDTH) -> Column:
    """Build a sketch of distinct digests, with at most `SKETCH_DEPTH * width` cells regardless of input size."""
    return _aggregate_cells(_build_cell_entries(digests, 1, lit(width)))


def subtract_sketches(left: Column, right: Column) -> Column:
    """Return the difference sketch: digests only in `left` count as 1, and digests only in `right` count as -1."""

    def negate_cell(cell: Column) -> Column:
        return make_struct(
            place=cell["place"],
            count=-cell["count"],
            digests=cell["digests"],
            checks=cell["checks"],
        )

    return _aggregate_cells(concat(left, transform(right, negate_cell)))


def peel_sketch(
    difference: Column, width: Column | int = DEFAULT_SKETCH_WIDTH
) -> Column:
    """Decode a difference sketch into a struct of `removed` and `added` digests, `width` and a `complete` flag.

    Decoding does not need the source texts and usually succeeds for up to `1.5 * width` differing paragraphs.
    """
    width = lit(width).cast("long")

    def find_pure_digests(cells: Column, sign: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (cell["count"] == sign)
            & (cell["checks"] == F.hash(cell["digests"])),
        )
        return array_distinct(pure_cells["digests"])

    def peel_digests(state: Column, decoded: Column) -> Column:
        removed = decoded["removed"]
        added = decoded["added"]
        stuck = size(removed) + size(added) == 0
        remaining = _aggregate_cells(
            concat(
                state["cells"],
                _build_cell_entries(removed, -1, width),
                _build_cell_entries(added, 1, width),
            )
        )
        return make_struct(
            cells=when(stuck, state["cells"]).otherwise(remaining),
            removed=concat(state["removed"], removed),
            added=concat(state["added"], added),
            stuck=stuck,
        )

    def peel_once(state: Column) -> Column:
        decoded = make_struct(
            removed=find_pure_digests(state["cells"], 1),
            added=find_pure_digests(state["cells"], -1),
        )
        return let(decoded, lambda digests: peel_digests(state, digests))

    def build_result(state: Column) -> Column:
        removed = sort_array(state["removed"])
        added = sort_array(state["added"])
        return make_struct(
            removed=removed,
            added=added,
            width=width,
            complete=size(state["cells"]) == 0,
        )

    empty_array = array().cast("array<bigint>")
    initial_state = make_struct(
        cells=difference.cast(_CELLS_SCHEMA),
        removed=empty_array,
        added=empty_array,
        stuck=lit(False),
    )
    final_state = repeat_until(
        initial_state,
        lambda state: state["stuck"] | (size(state["cells"]) == 0),
        peel_once,
        _PEELS_PER_WIDTH,
    )
    return let(final_state, build_result)


def summarize_version(text: Column, width: int = DEFAULT_SKETCH_WIDTH) -> Column:
    """Summarise a text for comparison as its `sketch` and the `digests` needed to build wider sketches."""
    return let(
        paragraph_digests(text),
        lambda digests: make_struct(
            sketch=build_sketch(digests, width), digests=digests
        ),
    )


def reconcile(old: Column, new: Column, width: int = DEFAULT_SKETCH_WIDTH) -> Column:
    """Diff two `summarize_version` results into `removed` and `added` digests, the `width` used, and `likeness`.

    `likeness` is the Jaccard similarity of the two paragraph sets, or 1 if both are empty.
    """

    def try_decode(previous: Column, current_width: Column) -> Column:
        def get_sketch(summary: Column) -> Column:
            return when(current_width == width, summary["sketch"]).otherwise(
                build_sketch(summary["digests"], current_width)
            )

        difference = let(
            transform(array(old, new), get_sketch),
            lambda sketches: subtract_sketches(sketches[0], sketches[1]),
        )
        return when(previous["complete"], previous).otherwise(
            peel_sketch(difference, current_width)
        )

    def build_result(decoded: Column) -> Column:
        union_size = size(old["digests"]) + size(decoded["added"])
        intersection_size = size(old["digests"]) - size(decoded["removed"])
        similarity = coalesce(try_divide(intersection_size, union_size), lit(1.0))
        change = make_struct(
            removed=decoded["removed"],
            added=decoded["added"],
            width=decoded["width"],
            likeness=similarity,
        )
        return when(decoded["complete"], change).otherwise(
            raise_error(lit("no table could be peeled"))
        )

    widths = [
        width * _GROWTH_FACTOR**retry
        for retry in range(_MAX_WIDTH_BITS)
        if width * _GROWTH_FACTOR**retry < 1 << _MAX_WIDTH_BITS
    ]
    initial_state = lit(None).cast(
        "struct<removed: array<bigint>, added: array<bigint>, width: bigint, complete: boolean>"
    )
    return aggregate(
        lit(widths).cast("array<bigint>"), initial_state, try_decode, build_result
    )


def serialize_sketch(sketch: Column) -> Column:
    """Serialise a sketch for storage as the string `[place:count:digests:checks ...]`."""
    fields = ("place", "count", "digests", "checks")
    cells = transform(
        sketch,
        lambda cell: concat_ws(":", *(cell[name].cast("string") for name in fields)),
    )
    return concat(lit("["), array_join(cells, " "), lit("]"))


def deserialize_sketch(fingerprint: Column) -> Column:
    """Parse a sketch written by `serialize_sketch`."""
    cells = array_remove(split(btrim(fingerprint, lit("[]")), " "), "")
    cell_fields = transform(cells, lambda cell: split(cell, ":"))
    return transform(
        cell_fields, lambda cell: struct(cell[0], cell[1], cell[2], cell[3])
    ).cast(_CELLS_SCHEMA)


def fingerprint_documents(
    docs: DataFrame, width: int = DEFAULT_SKETCH_WIDTH
) -> DataFrame:
    """Return `doc_id` and `fingerprint` for every row, including duplicates. Other columns are ignored."""
    return docs.select(
        "doc_id",
        serialize_sketch(build_sketch(paragraph_digests(col("text")), width)).alias(
            "fingerprint"
        ),
    )


def compare_versions(
    df: DataFrame, base_col: str, *other_cols: str, width: int = DEFAULT_SKETCH_WIDTH
) -> DataFrame:
    """Compare the text in `base_col` with the text in each of `other_cols`, row by row.

    Each of these columns is replaced by a struct of its `text` and `fingerprint`. The structs for `other_cols` also
    include `change`, the result of `reconcile` against the base. All rows and all remaining columns are preserved.
    """
    text_cols = (base_col, *other_cols)
    sketched_df = df.withColumns(
        {
            name: make_struct(
                text=col(name), version=summarize_version(col(name), width)
            )
            for name in text_cols
        }
    )

    def build_output_column(name: str) -> Column:
        summary = sketched_df[name]["version"]
        change = (
            {}
            if name == base_col
            else {"change": reconcile(sketched_df[base_col]["version"], summary, width)}
        )
        return make_struct(
            text=sketched_df[name]["text"],
            fingerprint=serialize_sketch(summary["sketch"]),
            **change,
        )

    return sketched_df.withColumns(
        {name: build_output_column(name) for name in text_cols}
    )
