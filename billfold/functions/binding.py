"""Helpers for binding values to names within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often it is referenced.

    Spark does not eliminate common subexpressions across branches or lambdas, which matters for
    expensive values such as a JSON parse or a full document scan.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def struct_of(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*(value.alias(name) for name, value in fields.items()))
