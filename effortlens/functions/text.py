"""Text helpers with the white-space rules of the tracker's command syntax."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a text.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(text: Column) -> Column:
    """Remove Unicode white space (including CR) from both ends."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def strip_leading(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+", "")


def first_word(text: Column) -> Column:
    """First run of non-space characters, '' if none."""
    return F.regexp_extract(text, r"(?U)^\s*(\S+)", 1)


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then` applied to `value`, which is computed once however often `then` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))
