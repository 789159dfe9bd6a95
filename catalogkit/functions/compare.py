"""Validated comparisons and LIKE patterns for user-supplied search arguments.

Search arguments arrive as text.  They are checked here and turned into Spark
literals, so that no argument is ever pasted into SQL text.
"""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F

# The comparison operators a search accepts; `==` means `=` and `<>` means `!=`.
OPERATORS = {
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "=": lambda c, v: c == v,
    "==": lambda c, v: c == v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    "!=": lambda c, v: c != v,
    "<>": lambda c, v: c != v,
}

_INTEGER = re.compile(r"[+-]?\d+")
_DECIMAL = re.compile(r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)")


def check_operator(op) -> str:
    if not isinstance(op, str) or op not in OPERATORS:
        raise ValueError(f"unsupported comparison operator: {op!r}")
    return op


def parse_integer(value) -> int:
    """An integer argument, given as an int or as decimal digits."""
    if isinstance(value, bool):
        raise ValueError(f"not an integer: {value!r}")
    if isinstance(value, int):
        return value
    if isinstance(value, str) and _INTEGER.fullmatch(value.strip()):
        return int(value.strip())
    raise ValueError(f"not an integer: {value!r}")


def parse_number(value) -> float:
    """A decimal argument, given as a number or as plain decimal text."""
    if isinstance(value, bool):
        raise ValueError(f"not a number: {value!r}")
    if isinstance(value, (int, float)):
        if value != value or value in (float("inf"), float("-inf")):
            raise ValueError(f"not a number: {value!r}")
        return float(value)
    if isinstance(value, str) and _DECIMAL.fullmatch(value.strip()):
        try:
            return float(Decimal(value.strip()))
        except InvalidOperation as exc:
            raise ValueError(f"not a number: {value!r}") from exc
    raise ValueError(f"not a number: {value!r}")


def compare(column: Column, op: str, value) -> Column:
    """`column <op> value` as a Spark predicate; null never matches."""
    return OPERATORS[check_operator(op)](column, F.lit(value))


def contains_pattern(text) -> str:
    """LIKE pattern for "contains `text`", where `%` and `_` stay wildcards.

    Backslash is Spark's LIKE escape character, so a backslash in the text is
    doubled to make it match itself.
    """
    if text is None:
        raise ValueError("search text must not be null")
    if not isinstance(text, str):
        raise ValueError(f"search text must be a string: {text!r}")
    return "%" + text.replace("\\", "\\\\") + "%"


def lower_contains(column: Column, text) -> Column:
    """Case-insensitive LIKE match of `column` against "contains `text`"."""
    pattern = F.lower(F.lit(contains_pattern(text)))
    return F.like(F.lower(column), pattern)
