"""What the corpus operators share: words, reading tables and storing steps.

A word is a maximal run of anything but ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effortlens.workspace import run_dir

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of `text` in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then` applied to `value`, which is computed once however often `then` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(df: DataFrame, step: str) -> DataFrame:
    """`df` written to the run's shared folder and read back, so that later steps neither
    repeat its work nor depend on the executors that did it."""
    path = run_dir(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
