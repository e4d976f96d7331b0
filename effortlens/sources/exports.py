"""Scanning the tracker's issue and note exports with declared schemas.

Exports may hold several versions of an issue or note (re-exported after an edit)
and exact copies. `read_issues` / `read_notes` keep every raw row, typed;
`current_issues` / `current_notes` keep the latest version per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effortlens.functions.timestamps import iso_date, utc_instant
from effortlens.operators.entries import annotate_entries, with_entry_texts

PERSON = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
])

RAW_ISSUES = T.StructType([
    T.StructField("iid", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("closed_at", T.StringType()),
    T.StructField("due_date", T.StringType()),
    T.StructField("time_stats", T.StructType([
        T.StructField("time_estimate", T.LongType()),
        T.StructField("total_time_spent", T.LongType()),
    ])),
    T.StructField("author", PERSON),
    T.StructField("assignees", T.ArrayType(PERSON)),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("description", T.StringType()),
])

RAW_NOTES = T.StructType([
    T.StructField("note_id", T.LongType()),
    T.StructField("iid", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("author", PERSON),
    T.StructField("system", T.BooleanType()),
    T.StructField("body", T.StringType()),
])

ISSUES = T.StructType([
    T.StructField("iid", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("closed_at", T.TimestampNTZType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("time_estimate", T.LongType()),
    T.StructField("total_time_spent", T.LongType()),
    T.StructField("assignee", T.StringType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("description", T.StringType()),
    T.StructField("author_name", T.StringType()),
])

NOTES = T.StructType([
    T.StructField("note_id", T.LongType()),
    T.StructField("iid", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("author", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("system", T.BooleanType()),
    T.StructField("body", T.StringType()),
])

STAFF = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("home_unit", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("day_hours", T.DoubleType()),
])

LABEL_CATALOG = T.StructType([
    T.StructField("label_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

LABEL_IDS = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("label_name", T.StringType()),
])

COMMAND_DEFS = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("is_pattern", T.BooleanType()),
    T.StructField("family", T.StringType()),
])


def scan(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table with a declared schema (no inference)."""
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.json(path)
    return reader.format(fmt).load(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def assignee_names() -> Column:
    """Usernames of a raw issue's assignees, joined with ','."""
    return F.array_join(F.transform(F.coalesce("assignees", F.array()), lambda a: a["username"]), ",").alias("assignee")


def type_issues(raw: DataFrame) -> DataFrame:
    """Raw issue rows to typed rows: UTC instants, dates, flat totals, assignee list."""
    return raw.select(
        "iid", "title", "state",
        utc_instant(F.col("created_at")).alias("created_at"),
        utc_instant(F.col("updated_at")).alias("updated_at"),
        utc_instant(F.col("closed_at")).alias("closed_at"),
        iso_date(F.col("due_date")).alias("due_date"),
        F.col("time_stats.time_estimate").alias("time_estimate"),
        F.col("time_stats.total_time_spent").alias("total_time_spent"),
        assignee_names(),
        "labels", "description",
        F.col("author.name").alias("author_name"),
    )


def type_notes(raw: DataFrame) -> DataFrame:
    """Raw note rows to typed rows: UTC instants, author name and username."""
    return raw.select(
        "note_id", "iid",
        utc_instant(F.col("created_at")).alias("created_at"),
        utc_instant(F.col("updated_at")).alias("updated_at"),
        F.col("author.name").alias("author"),
        F.col("author.username").alias("username"),
        "system", "body",
    )


def read_issues(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every raw issue row, typed (repeats kept)."""
    return type_issues(scan(spark, path, RAW_ISSUES, fmt))


def read_notes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every raw note row, typed (repeats kept)."""
    return type_notes(scan(spark, path, RAW_NOTES, fmt))


def latest_version(df: DataFrame, key: str, version: str = "updated_at") -> DataFrame:
    """Keep, per key, the row with the latest version stamp.

    A top-1 per key: Spark plans it as a per-partition group limit before the
    shuffle (so repeated versions shrink map-side) and keeps column pruning, so a
    job that needs a few columns does not carry whole rows through the exchange.
    Rows equal in key and version are identical, so ties may pick any of them.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def current_issues(issues: DataFrame) -> DataFrame:
    """Latest version of each issue (rows equal in iid and updated_at are copies)."""
    return latest_version(issues, "iid")


def current_notes(notes: DataFrame) -> DataFrame:
    """Latest version of each note; notes of missing issues are kept."""
    return latest_version(notes, "note_id")


def read_staff(spark: SparkSession, path: str) -> DataFrame:
    return scan(spark, path, STAFF)


def read_label_catalog(spark: SparkSession, path: str) -> DataFrame:
    return scan(spark, path, LABEL_CATALOG)


def read_command_defs(spark: SparkSession, path: str) -> DataFrame:
    return scan(spark, path, COMMAND_DEFS)


def builtin_command_defs(spark: SparkSession) -> DataFrame:
    from effortlens.config import BUILTIN_COMMANDS
    return spark.createDataFrame(BUILTIN_COMMANDS, COMMAND_DEFS)


class Exports:
    """The tables of one export folder, typed and reduced to current versions once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.raw_issues = read_issues(spark, table_path(data_dir, "issues"))
        self.raw_notes = read_notes(spark, table_path(data_dir, "notes"))
        self.issues = current_issues(self.raw_issues)
        self.notes = annotate_entries(current_notes(with_entry_texts(self.raw_notes)))
        #: Whether `issues` and `notes` were replaced by stored current rows.
        self.stored = False

    def notes_after(self, prepare: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Current notes that went through `prepare`, which works row by row and so can shorten
        texts before versions are compared."""
        return prepare(self.notes) if self.stored else current_notes(prepare(self.raw_notes))

    def materialize(self, folder: str) -> "Exports":
        """Write the current issues and notes under `folder` and read them back.

        Jobs that build several tables then deduplicate the exports once, and the
        stored copies cut the lineage back to the raw exports.
        """
        self.issues.write.mode("overwrite").parquet(f"{folder}/current_issues")
        self.notes.select(NOTES.names).write.mode("overwrite").parquet(f"{folder}/current_notes")
        self.issues = self.spark.read.schema(ISSUES).parquet(f"{folder}/current_issues")
        self.notes = self.spark.read.schema(NOTES).parquet(f"{folder}/current_notes")
        self.stored = True
        return self

    @property
    def command_defs(self) -> DataFrame:
        return read_command_defs(self.spark, table_path(self.data_dir, "command_defs"))

    @property
    def staff(self) -> DataFrame:
        return read_staff(self.spark, table_path(self.data_dir, "staff"))

    @property
    def label_ids(self) -> DataFrame:
        return scan(self.spark, table_path(self.data_dir, "label_ids"), LABEL_IDS)

    @property
    def label_catalog(self) -> DataFrame:
        return read_label_catalog(self.spark, table_path(self.data_dir, "label_catalog"))
