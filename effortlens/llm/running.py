"""Running values over sorted rows without one task for a whole table or group.

Rows are cut into blocks that follow each other in the order asked for. A value runs within
its block, and the totals of earlier blocks, one row each, are added to it. Rows with equal
keys may spread over several blocks, so a key that holds much of a table doesn't slow it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effortlens.llm.words import stored

#: Aggregates that can run, with how two of their results become one.
JOINED: dict[Callable, Callable[[Column, Column], Column]] = {
    F.sum: lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    F.bit_xor: lambda a, b: F.coalesce(a, F.lit(0)).bitwiseXOR(F.coalesce(b, F.lit(0))),
    F.max: F.greatest,
}


def in_blocks(rows: DataFrame, *order: str) -> DataFrame:
    """`rows`, stored, with `block` and a number `row` that settles ties in `order`."""
    numbered = rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order, "row")
    return stored(numbered.withColumn("block", F.spark_partition_id()), "blocks")


def running(rows: DataFrame, by: list[str], order: list[str], values: dict[str, tuple[Callable, Column]]) -> DataFrame:
    """Add to rows from `in_blocks` each value's aggregate over the rows of the same `by` up to
    this one. Rows with a null in `by` are left out."""
    within = Window.partitionBy(*by, "block").orderBy(*order, "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*by).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*by, "block").agg(*(aggregate(value).alias(name) for name, (aggregate, value) in values.items()))
    before = totals.select(*by, "block", *(aggregate(name).over(earlier).alias(f"{name} before") for name, (aggregate, _) in values.items()))
    here = rows.select("*", *(aggregate(value).over(within).alias(name) for name, (aggregate, value) in values.items()))
    return here.join(before, [*by, "block"]).select(
        *rows.columns, *(JOINED[aggregate](F.col(f"{name} before"), F.col(name)).alias(name) for name, (aggregate, _) in values.items()))
