"""Document fingerprinting and diffing with invertible Bloom lookup tables (IBLTs).

Each paragraph digest is inserted into one cell in each of three hash tables. Subtracting the
sketches of two versions cancels all shared paragraphs, regardless of their number. The difference
is decoded by peeling: a pure cell holds a single digest, and removing that digest can make other
cells pure (Goodrich and Mitzenmacher, 2011; Eppstein et al., 2011). All operations are projections
using built-in Spark functions and take O(n log n) time for a text of n paragraphs.

A paragraph is a non-blank line with surrounding whitespace trimmed. A text is treated as a set of
paragraphs, so order and duplicates are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from changeflow.llm.expressions import let

NUM_HASH_TABLES = 3
# Cells per hash table. At this width, a diff of a dozen paragraphs can almost always be decoded.
DEFAULT_WIDTH = 16

_PARAGRAPH_PATTERN = r"(?d)\S(?:.*\S)?"
_MAX_PEELING_PASSES = 24
# The width at least doubles on each retry, and only non-empty cells are stored.
_MAX_RETRIES = 24
_ITEMS_SCHEMA = "array<struct<digest bigint, count int>>"


def compare_versions(
    documents: DataFrame,
    version_cols: Sequence[str],
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Compare each row's `text` with the text in each of `version_cols`.

    Returns `passthrough_cols`, the text's `fingerprint`, and one struct per version column, under
    the same name, with the fields from `diff_sketches` and that version's `fingerprint`.

    Null text is treated as empty, and long texts are not truncated. Rows are processed
    independently, so duplicates and null ids need no special handling. Other columns are ignored,
    and empty input produces empty output.
    """
    if width < 1:
        raise ValueError("A table needs at least one cell.")
    sketches = transform(
        array("text", *version_cols), lambda text: build_sketch(text, width)
    )
    sketches_df = documents.select(
        struct(*passthrough_cols).alias("kept"), sketches.alias("sketches")
    )
    base_sketch = col("sketches")[0]
    comparisons = transform(
        F.slice("sketches", 2, len(version_cols)),
        lambda sketch: struct(
            diff_sketches(base_sketch, sketch).alias("diff"), sketch.alias("sketch")
        ),
    )
    compared_df = sketches_df.select(
        "kept", base_sketch.alias("own"), comparisons.alias("outcomes")
    )

    def build_version_result(comparison: Column) -> Column:
        return comparison["diff"].withField(
            "fingerprint", fingerprint(comparison["sketch"])
        )

    return compared_df.select(
        "kept.*",
        fingerprint(col("own")).alias("fingerprint"),
        *(
            build_version_result(col("outcomes")[i]).alias(name)
            for i, name in enumerate(version_cols)
        ),
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs."""
    paragraphs = regexp_extract_all(coalesce(text, lit("")), lit(_PARAGRAPH_PATTERN), 0)
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def build_sketch(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Build a sketch with the non-empty `cells` at this `width` and the `digests` for resizing."""
    width_col = lit(width).cast("bigint")
    return let(
        paragraph_digests(text),
        lambda digests: _sketch_struct(
            width_col, _build_cells(digests, width_col), digests
        ),
    )


def fingerprint(sketch: Column) -> Column:
    """Serialise a sketch to a bounded-length string: width, then `cell:count:digest:check` per cell."""
    cells = transform(
        sketch["cells"],
        lambda c: concat_ws(
            ":", c["cell"], c["count"], F.hex(c["digest"]), F.hex(c["check"])
        ),
    )
    return concat_ws(" ", sketch["width"], cells)


def read_fingerprint(text: Column) -> Column:
    """Parse a stored fingerprint into a sketch. It has no `digests`, so it cannot be resized."""

    def parse_hex(digits: Column) -> Column:
        return conv(digits, 16, -10).cast("bigint")

    def parse_cell(fields: Column) -> Column:
        cell_index = fields[0].cast("bigint")
        count = fields[1].cast("int")
        return _cell_struct(
            cell_index, count, parse_hex(fields[2]), parse_hex(fields[3])
        )

    entries = regexp_extract_all(text, lit(r" (\S+)"), 1)
    cells = transform(entries, lambda entry: let(split(entry, ":"), parse_cell))
    width = substring_index(text, " ", 1).cast("bigint")
    return _sketch_struct(width, cells, lit(None).cast("array<bigint>"))


def diff_sketches(old: Column, new: Column) -> Column:
    """Decode the difference between two sketches of equal width.

    Returns a struct with the sorted `removed` and `added` digests, `likeness` (the Jaccard
    similarity of the paragraph sets, 1 if both are empty) and the `width` at which peeling
    succeeded. If peeling stalls, both sketches are rebuilt at a larger width. Returns null if a
    rebuild is needed but either sketch has no `digests`, or if the widths differ.
    """
    can_resize = old["digests"].isNotNull() & new["digests"].isNotNull()

    def resize_and_retry(state: Column, _retry: Column) -> Column:
        max_diff_size = size(old["digests"]) + size(new["digests"])
        next_width = greatest(
            2 * state["width"], least(_estimate_diff_size(state), max_diff_size)
        )
        next_state = let(
            next_width,
            lambda w: _peel(*(_build_cells(s["digests"], w) for s in (old, new)), w),
        )
        return when((size(state["cells"]) > 0) & can_resize, next_state).otherwise(
            state
        )

    def build_result(state: Column) -> Column:
        def get_digests(count: int) -> Column:
            return sort_array(
                F.filter(state["found"], lambda item: item["count"] == count)["digest"]
            )

        shared_count = _array_sum(old["cells"]["count"]) / NUM_HASH_TABLES - size(
            get_digests(1)
        )
        similarity = coalesce(
            try_divide(shared_count, shared_count + size(state["found"])), lit(1.0)
        )
        result = struct(
            get_digests(1).alias("removed"),
            get_digests(-1).alias("added"),
            similarity.alias("likeness"),
            state["width"].alias("width"),
        )
        return when(size(state["cells"]) == 0, result)

    initial_state = _peel(old["cells"], new["cells"], old["width"])
    diff = aggregate(
        array_repeat(lit(0), _MAX_RETRIES),
        initial_state,
        resize_and_retry,
        build_result,
    )
    return when(old["width"] == new["width"], diff)


def _peel(old_cells: Column, new_cells: Column, width: Column) -> Column:
    """Subtract the cells, then peel all pure cells in each pass until no pure cell remains.

    Returns the decoded items in `found` and the remaining `cells`, which are empty on success.
    """

    def build_state(cells: Column, decoded_items: Column, is_done: Column) -> Column:
        fields = {
            "width": width,
            "cells": cells,
            "found": decoded_items,
            "is_over": is_done,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def peel_pure_cells(state: Column, _pass: Column) -> Column:
        def peel_items(items: Column) -> Column:
            remaining_cells = _subtract_cells(
                state["cells"], _build_cell_entries(items, width)
            )
            return build_state(
                remaining_cells, concat(state["found"], items), size(items) == 0
            )

        pure_cells = F.filter(
            state["cells"],
            lambda c: (F.abs(c["count"]) == 1)
            & (c["check"] == _digest_checksum(c["digest"])),
        )
        items = concat(*(_distinct_items(pure_cells, count) for count in (1, -1)))
        return when(state["is_over"], state).otherwise(let(items, peel_items))

    initial_state = build_state(
        _subtract_cells(old_cells, new_cells), array().cast(_ITEMS_SCHEMA), lit(False)
    )
    return aggregate(
        array_repeat(lit(0), _MAX_PEELING_PASSES), initial_state, peel_pure_cells
    )


def _estimate_diff_size(state: Column) -> Column:
    """Estimate how many paragraphs differ. Each adds 1 to its cell's expected squared count."""
    squared_counts = transform(
        state["cells"]["count"], lambda count: count.cast("bigint") * count
    )
    return size(state["found"]) + ceil(_array_sum(squared_counts) / NUM_HASH_TABLES)


def _distinct_items(cells: Column, count: int) -> Column:
    """Return the distinct items in cells with the given `count`.

    Deduplicates the digests first: Spark hashes numbers, but takes quadratic time on structs.
    """
    digests = F.filter(cells, lambda cell: cell["count"] == count)["digest"]
    return _digests_to_items(array_distinct(digests), count)


def _digests_to_items(digests: Column, count: int) -> Column:
    return transform(
        digests, lambda d: struct(d.alias("digest"), lit(count).alias("count"))
    )


def _build_cells(digests: Column, width: Column) -> Column:
    return _sum_by_cell(_build_cell_entries(_digests_to_items(digests, 1), width))


def _build_cell_entries(items: Column, width: Column) -> Column:
    """Build one cell entry per item and hash table. Different widths hash independently."""

    def build_entry(item: Column, table_index: Column) -> Column:
        digest = item["digest"]
        cell_index = table_index * width + pmod(
            xxhash64(digest, table_index, width), width
        )
        return _cell_struct(cell_index, item["count"], digest, _digest_checksum(digest))

    table_indices = lit(list(range(NUM_HASH_TABLES)))
    return flatten(
        transform(
            table_indices, lambda t: transform(items, lambda item: build_entry(item, t))
        )
    )


def _subtract_cells(left: Column, right: Column) -> Column:
    negated = transform(
        right, lambda c: _cell_struct(c["cell"], -c["count"], c["digest"], c["check"])
    )
    return _sum_by_cell(concat(left, negated))


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell, sorted by cell index, and drop cells that cancel to zero."""

    def merge_entries(acc: Column, entry: Column) -> Column:
        digest, checksum = (
            acc[name].bitwiseXOR(entry[name]) for name in ("digest", "check")
        )
        return _cell_struct(
            acc["cell"], acc["count"] + entry["count"], digest, checksum
        )

    def sum_runs(sorted_entries: Column) -> Column:
        def mark_run_end(entry: Column, index: Column) -> Column:
            return when(
                ~entry["cell"].eqNullSafe(get(sorted_entries, index + 1)["cell"]), index
            )

        def reduce_run(end: Column, previous_end: Column) -> Column:
            start = coalesce(previous_end + 1, lit(0))
            return aggregate(
                F.slice(sorted_entries, start + 1, end - start),
                sorted_entries[end],
                merge_entries,
            )

        return let(
            array_compact(transform(sorted_entries, mark_run_end)),
            lambda ends: transform(
                ends, lambda end, i: reduce_run(end, get(ends, i - 1))
            ),
        )

    cell_sums = let(sort_array(entries), sum_runs)
    return F.filter(
        cell_sums, lambda c: (c["count"] != 0) | (c["digest"] != 0) | (c["check"] != 0)
    )


def _cell_struct(
    cell_index: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    fields = {"cell": cell_index, "count": count, "digest": digest, "check": checksum}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _sketch_struct(width: Column, cells: Column, digests: Column) -> Column:
    return struct(width.alias("width"), cells.alias("cells"), digests.alias("digests"))


def _digest_checksum(digest: Column) -> Column:
    """Return a 32-bit checksum that distinguishes a single digest from the XOR of several."""
    return shiftrightunsigned(xxhash64(digest), 32)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)
