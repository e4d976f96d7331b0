"""Invariants over real rows and generated values."""

import random

from pyspark.sql import functions as F

from effortlens.functions.durations import duration_label, parse_duration
from effortlens.plans import jobs
from effortlens.sources.exports import Exports


def test_label_then_parse_returns_the_seconds(spark):
    rng = random.Random(5)
    values = [1, 59, 60, 61, 3599, 3600, 28799, 28800, 143999, 144000, 575999, 576000, 579662]
    values += [rng.randrange(1, 10**9) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "s bigint")
    back = df.select("s", parse_duration(duration_label(F.col("s")))["seconds"].alias("b"))
    assert back.filter(F.col("s") != F.col("b")).count() == 0


def test_wide_table_has_one_row_per_issue(spark, small_dir):
    wide = jobs.run_wide_project_export(spark, small_dir)
    issues = Exports(spark, small_dir).issues
    assert wide.count() == wide.select("iid").distinct().count() == issues.count()
