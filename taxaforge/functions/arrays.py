"""Column expressions for sparse-to-dense conversion and binary search in sorted arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_sparse_row(index: Column | str, value: Column | str) -> Column:
    """Aggregate a sparse row's entries into ``array<struct<index, value>>``, sorted by index."""
    entry = F.named_struct(F.lit("index"), index, F.lit("value"), value)
    return F.sort_array(F.collect_list(entry))


def collect_sorted(value: Column | str, order_by: Column | str) -> Column:
    """Aggregate the values of a bounded-size group into an array sorted by ``order_by``."""
    return collect_sparse_row(order_by, value)["value"]


def _next_free_index(row: Column, n_entries: Column) -> Column:
    return F.coalesce(F.get(row, n_entries - 1)["index"] + 1, F.lit(0))


def to_dense_array(row: Column, width: Column) -> Column:
    """Convert a ``collect_sparse_row`` result to a dense array of length ``width``.

    Indices are zero-based, and a null row yields all zeros. Gaps are zero-filled in a single pass,
    because a map lookup per position would cost O(width * entries).
    """

    def zeros(count: Column) -> Column:
        return F.array_repeat(F.lit(0.0), count.cast("int"))

    def pad_entry(entry: Column, i: Column) -> Column:
        return F.array_append(
            zeros(entry["index"] - _next_free_index(row, i)), entry["value"]
        )

    tail = zeros(width - _next_free_index(row, F.size(row)))
    return F.coalesce(
        F.concat(F.flatten(F.transform(row, pad_entry)), tail), zeros(width)
    )


def to_dense_text(row: Column, width: Column, separator: str) -> Column:
    """Like ``to_dense_array``, but return a string with ``separator`` before every value."""

    def zeros(count: Column) -> Column:
        return F.repeat(F.lit(f"{separator}0"), count.cast("int"))

    def pad_entry(entry: Column, i: Column) -> Column:
        padding = zeros(entry["index"] - _next_free_index(row, i))
        return F.concat(padding, F.lit(separator), entry["value"].cast("string"))

    tail = zeros(width - _next_free_index(row, F.size(row)))
    return F.concat(F.array_join(F.transform(row, pad_entry), ""), tail)


def count_at_most(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Binary search an ascending array of up to ``max_size`` elements to count those <= ``value``."""
    steps = F.lit([2**power for power in reversed(range(max_size.bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
