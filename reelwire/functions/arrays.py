"""Helpers for array column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def literal_array(values: list, element_type: DataType) -> Column:
    """Build an array literal from numbers, strings, dates or dictionaries of those types."""
    return F.from_json(F.lit(json.dumps(values, default=str)), ArrayType(element_type))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if referenced repeatedly."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_tail(array: Column) -> Column:
    """Return the array without its first element."""
    return F.filter(array, lambda _, index: index > 0)
