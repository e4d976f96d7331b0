"""How likely a project is closed within so many weeks, by size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effortlens.operators.labels import add_project_dimensions

WEEK = 7 * 86_400_000_000  # microseconds


def closing_forecast(issues: DataFrame) -> DataFrame:
    """Per size and number of weeks: projects seen that long, and the share closed by then.

    The share is a product-limit estimate, so open projects count for as long as they were
    seen. Ages are compared exactly within their week; weeks are then put together, so a
    size with many projects is spread over tasks.
    """
    dims = add_project_dimensions(issues.select("iid", "labels", "created_at", "closed_at", "updated_at"))
    latest = F.lit(issues.agg(F.max("updated_at").cast("string")).first()[0]).cast("timestamp_ntz")
    age = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.coalesce("closed_at", latest))
    aged = dims.select("size", age.alias("age"), F.col("closed_at").isNotNull().alias("closed")).filter("age >= 0")
    # A closing at exactly w weeks belongs to week w, one at age 0 to week 0.
    ages = aged.groupBy("size", F.ceil(F.col("age") / F.lit(WEEK)).alias("week"), "age").agg(
        F.count("*").alias("n"), F.count_if("closed").alias("closed"))
    older = Window.partitionBy("size").orderBy(F.desc("week")).rowsBetween(Window.unboundedPreceding, -1)
    later = ages.groupBy("size", "week").agg(F.sum("n").alias("n")).select(
        F.col("size").alias("_size"), F.col("week").alias("_week"), F.coalesce(F.sum("n").over(older), F.lit(0)).alias("_later"))
    here = Window.partitionBy("size", "week").orderBy(F.desc("age"))
    at_risk = ages.withColumn("_here", F.sum("n").over(here)).join(later, F.col("size").eqNullSafe(F.col("_size")) & (F.col("week") == F.col("_week")))
    open_share = at_risk.filter("closed > 0").groupBy("size", "week").agg(F.product(1 - F.col("closed") / (F.col("_here") + F.col("_later"))).alias("_open"))

    seen = aged.groupBy("size", F.floor(F.col("age") / F.lit(WEEK)).alias("week")).agg(F.count("*").alias("n"))
    grid = seen.groupBy("size").agg(F.max("week").alias("_last")).select("size", F.explode(F.sequence(F.lit(0).cast("bigint"), "_last")).alias("week"))
    by_week = grid.withColumnsRenamed({"size": "_size", "week": "_week"})
    match = lambda table: F.col("_size").eqNullSafe(table["size"]) & (F.col("_week") == table["week"])
    weeks = by_week.join(seen, match(seen), "left").select("_size", "_week", "n").join(open_share, match(open_share), "left")
    size = Window.partitionBy("_size").orderBy("_week")
    return weeks.select(
        F.col("_size").alias("size"), F.col("_week").cast("int").alias("weeks"),
        F.sum(F.coalesce("n", F.lit(0))).over(size.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("n_seen"),
        (1 - F.product(F.coalesce("_open", F.lit(1.0))).over(size.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("closed_share"),
    ).filter("weeks > 0")
