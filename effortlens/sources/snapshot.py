"""Nested project records: one row per project with its facts as ordered arrays.

The snapshot is a checkpoint of the v2 build that can be stored as Parquet or as
JSON Lines and flattened back to the fact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effortlens.operators.labels import classify_labels

TIME_ENTRY = T.StructType([
    T.StructField("note_id", T.LongType()), T.StructField("spender", T.StringType()),
    T.StructField("time_spentat", T.TimestampNTZType()), T.StructField("timespent_s", T.LongType()),
])
KPI = T.StructType([
    T.StructField("note_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("kpi_name", T.StringType()), T.StructField("kpi_value", T.LongType()),
])
METADATA = T.StructType([
    T.StructField("note_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("item_no", T.IntegerType()), T.StructField("metadata_name", T.StringType()),
    T.StructField("metadata_value", T.StringType()),
])
SNAPSHOT = T.StructType([
    T.StructField("iid", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("time_entries", T.ArrayType(TIME_ENTRY)),
    T.StructField("kpis", T.ArrayType(KPI)),
    T.StructField("metadata", T.ArrayType(METADATA)),
])

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _nest(df: DataFrame, order: list[str], fields: list[str], name: str) -> DataFrame:
    """Per iid, an array of `fields` structs sorted by the `order` columns."""
    keyed = F.struct(F.struct(*order).alias("k"), F.struct(*fields).alias("v"))
    return df.groupBy("iid").agg(F.array_sort(F.collect_list(keyed)).alias("_a")) \
        .select("iid", F.transform("_a", lambda x: x["v"]).alias(name))


def project_snapshot(issues: DataFrame, ledger: DataFrame, kpis: DataFrame,
                     metadata: DataFrame) -> DataFrame:
    """One nested record per issue. `kpis` and `metadata` need a UTC `created_at`.

    Facts are kept in source order: the description first, then notes by
    (created_at, note_id), then line and item.
    """
    is_note = F.col("note_id").isNotNull().alias("_is_note")
    te = _nest(ledger, ["note_id"], ["note_id", "spender", "time_spentat", "timespent_s"], "time_entries")
    kp = _nest(kpis.withColumn("_is_note", is_note),
               ["_is_note", "created_at", "note_id", "line_no"],
               ["note_id", "line_no", "kpi_name", "kpi_value"], "kpis")
    md = _nest(metadata.withColumn("_is_note", is_note),
               ["_is_note", "created_at", "note_id", "line_no", "item_no"],
               ["note_id", "line_no", "item_no", "metadata_name", "metadata_value"], "metadata")
    def filled(c, t):
        return F.coalesce(F.col(c), F.array().cast(T.ArrayType(t))).alias(c)
    return issues.select("iid", "title", "state", "created_at", "labels") \
        .join(te, "iid", "left").join(kp, "iid", "left").join(md, "iid", "left") \
        .select("iid", "title", "state", "created_at", "labels",
                filled("time_entries", TIME_ENTRY), filled("kpis", KPI), filled("metadata", METADATA))


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    snapshot.write.mode("overwrite").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT).parquet(path)


def write_snapshot_json(snapshot: DataFrame, path: str) -> None:
    """JSON Lines, one object per project, ISO timestamps with microseconds."""
    snapshot.write.mode("overwrite").option("timestampNTZFormat", TS_FORMAT).json(path)


def read_snapshot_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT).option("timestampNTZFormat", TS_FORMAT).json(path)


def snapshot_tables(snapshot: DataFrame) -> dict[str, DataFrame]:
    """Flatten a snapshot to the ledger, KPI, metadata, task and other-label tables."""
    ledger = snapshot.select("iid", F.inline("time_entries")).select(
        "note_id", "iid", "time_spentat", "spender",
        F.date_format(F.col("time_spentat").cast("date"), "yyyy-MM").alias("yearmonth"), "timespent_s")
    kpis = snapshot.select("iid", F.inline("kpis")).select("iid", "note_id", "line_no", "kpi_name", "kpi_value")
    metadata = snapshot.select("iid", F.inline("metadata")).select(
        "iid", "note_id", "line_no", "item_no", "metadata_name", "metadata_value")
    labels = classify_labels(snapshot.select("iid", "labels"))
    tasks = labels.filter(F.col("kind") == "task").select("iid", "pos", F.col("value").alias("task"))
    other = labels.filter(F.col("kind") == "other").select("iid", "pos", F.col("label").alias("label_name"))
    return {"ledger": ledger, "kpis": kpis, "metadata": metadata, "tasks": tasks, "other_labels": other}
