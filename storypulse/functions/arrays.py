"""Helpers for array and map expressions."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    from_json,
    lit,
    map_from_arrays,
    sequence,
    size,
    transform,
)

_SQL_TYPES = {str: "string", int: "int", float: "double"}


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    Catalyst inlines a column that is referenced once, even into a lambda, where it would then be
    recomputed for every array element. Binding it as a lambda variable keeps the cost linear.
    """
    return transform(F.array(value), lambda x: func(x))[0]


def literal_array(values: Iterable, element_type: str | None = None) -> Column:
    """Build a constant array from a single JSON literal. The element type defaults to that of the first value."""
    values = list(values)
    element_type = element_type or (_SQL_TYPES[type(values[0])] if values else "string")
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def literal_map(mapping: Mapping, key_type: str, value_type: str) -> Column:
    """Build a constant map column from a small mapping."""
    return map_from_arrays(
        literal_array(mapping.keys(), key_type),
        literal_array(mapping.values(), value_type),
    )


def array_indices(array: Column) -> Column:
    """Return the zero-based indices of an array, or an empty array for empty input."""
    return F.slice(sequence(lit(0), size(array)), 1, size(array))


def array_sum(array: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Apply ``func`` to each element and sum the results from left to right as a double."""
    return aggregate(array, lit(0.0), lambda acc, x: acc + func(x))


def argmax(array: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (array_position(array, array_max(array)) - 1).cast("int")
