"""Aggregate, filter, search and group array columns.

A generated file can contain a hundred thousand identifiers, so these functions avoid quadratic time.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from codeassay.functions.literals import constant

# Up to this array length, a linear scan is faster than binary search.
_SCAN_LIMIT = 512


def record(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, and pass it to ``body``.

    Spark re-evaluates an expression inside a lambda for every element, and may inline a plain
    column there too. Binding the value keeps the cost linear in the length of the array.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def count_where(items: Column, predicate: Callable[..., Column]) -> Column:
    """Count the elements that satisfy a predicate, which may also take the element's index."""
    return F.array_size(F.filter(items, predicate)).cast("bigint")


def total(numbers: Column, data_type: str = "bigint") -> Column:
    """Sum the elements of an array from left to right."""
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def count_below(sorted_items: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""

    def search_step(count: Column, stride: Column) -> Column:
        candidate = count + stride
        return F.when(F.get(sorted_items, candidate - 1) < value, candidate).otherwise(
            count
        )

    strides = constant([2**bit for bit in reversed(range(31))], "array<int>")
    return F.aggregate(strides, F.lit(0), search_step)


def first_at_least(sorted_items: Column, value: Column) -> Column:
    """Return the first element of a sorted array that is at least ``value``, or null if none is."""
    return F.get(sorted_items, count_below(sorted_items, value))


def holds(sorted_items: Column, value: Column) -> Column:
    """Check whether a sorted array contains a value."""
    linear_scan = F.when(
        F.array_size(sorted_items) <= _SCAN_LIMIT, F.array_contains(sorted_items, value)
    )
    return linear_scan.otherwise(first_at_least(sorted_items, value).eqNullSafe(value))


def filter_by_field(items: Column, field: str, values: Column) -> Column:
    """Filter an array of structs to those whose ``field`` is in ``values``."""
    return let(
        F.sort_array(values),
        lambda allowed: F.filter(items, lambda x: holds(allowed, x[field])),
    )


def filter_with_previous(
    items: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Sort an array of structs and filter it by ``predicate(previous, struct)``.

    Each returned struct has its predecessor in a new ``previous`` field, null if it has none.
    """

    def filter_sorted(sorted_items: Column) -> Column:
        def attach_previous_if_match(item: Column, i: Column) -> Column:
            previous = F.get(sorted_items, i - 1)
            return F.when(
                predicate(previous, item), item.withField("previous", previous)
            )

        return F.array_compact(F.transform(sorted_items, attach_previous_if_match))

    return let(F.sort_array(items), filter_sorted)


def group_by_key(items: Column, key: str) -> Column:
    """Group structs into one sorted array per value of ``key``, which must be their first field."""

    def group_sorted(sorted_items: Column) -> Column:
        def get_group_end(item: Column, i: Column) -> Column:
            return F.when(~F.get(sorted_items, i + 1)[key].eqNullSafe(item[key]), i + 1)

        def split_groups(end_offsets: Column) -> Column:
            def slice_group(end: Column, i: Column) -> Column:
                start = F.coalesce(F.get(end_offsets, i - 1), F.lit(0))
                return F.slice(sorted_items, start + 1, end - start)

            return F.transform(end_offsets, slice_group)

        return let(
            F.array_compact(F.transform(sorted_items, get_group_end)), split_groups
        )

    return let(F.sort_array(items), group_sorted)
